-- Every member of a cohort in every year since it entered.
WITH members AS (
    SELECT gvkey, min(year) AS cohort, max(year) AS final,
           unnest(generate_series(min(year), (SELECT max(year) FROM published_years)))::INT AS seen
    FROM published_years GROUP BY gvkey
)
SELECT cohort, seen AS year, count(own.gvkey) AS n_active, count(*) FILTER (final < seen) AS n_gone,
       1 - count(*) FILTER (final < seen) / count(*) AS survival, sum(coalesce(own.xval, 0)) AS xval,
       sum(sum(coalesce(own.xval, 0))) OVER (PARTITION BY cohort ORDER BY seen) AS cum_xval
FROM members LEFT JOIN published_years AS own ON own.gvkey = members.gvkey AND own.year = seen GROUP BY cohort, seen
