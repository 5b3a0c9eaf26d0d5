-- Each company's quintile in a period against its quintile in the next.
WITH ranked AS (
    SELECT period, gvkey, (1 + 5 * (row_number() OVER (PARTITION BY period ORDER BY total DESC, gvkey) - 1)
                                 // count(*) OVER (PARTITION BY period))::INT AS quintile
    FROM (SELECT year - year % 5 AS period, gvkey, sum(xval) AS total FROM published_years GROUP BY ALL)
)
SELECT earlier.period, earlier.quintile AS from_quintile, later.quintile AS to_quintile, count(*) AS n_companies,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.period, earlier.quintile) AS share
FROM ranked AS earlier LEFT JOIN ranked AS later ON later.gvkey = earlier.gvkey AND later.period = earlier.period + 5
WHERE earlier.period + 5 IN (SELECT period FROM ranked) GROUP BY 1, 2, 3
