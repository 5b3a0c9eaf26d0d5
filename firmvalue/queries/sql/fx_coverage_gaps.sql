-- Runs of days without a rate between a currency's first and last quote.
WITH calendar AS (
    SELECT curcd, unnest(generate_series(min(datadate), max(datadate), INTERVAL 1 DAY))::DATE AS datadate
    FROM staged_quotes WHERE curcd IS NOT NULL GROUP BY curcd
), uncovered AS (
    SELECT *, datadate - (row_number() OVER (PARTITION BY curcd ORDER BY datadate))::INT AS run
    FROM calendar ANTI JOIN (FROM staged_cross_rates WHERE usdconv IS NOT NULL) USING (curcd, datadate)
)
SELECT curcd, min(datadate) AS first_day, max(datadate) AS last_day, count(DISTINCT datadate)::INT AS n_days,
       count(gvkey) AS n_quotes, count(DISTINCT gvkey) AS n_companies
FROM uncovered LEFT JOIN staged_quotes USING (curcd, datadate) GROUP BY curcd, run
