-- The built company-years, summarised by year.
WITH released AS (
    SELECT own.*,
           EXISTS (SELECT 1 FROM build_company_years AS b WHERE b.gvkey = own.gvkey AND b.year = own.year - 1) AS stayed,
           IF(floor(gsubind / 10000) IN (2540, 4040), 'relabelled',
              (SELECT max(s.sector) FROM sectors AS s WHERE s.gics4d = floor(own.gsubind / 10000))) AS sector,
           (SELECT max(c.country) FROM countries AS c WHERE c.loc = own.loc) AS country
    FROM build_company_years AS own
)
SELECT year, count(*) AS nco, count(*) FILTER (NOT stayed) AS n_entered,
       (SELECT count(*) FROM released AS r WHERE r.year = own.year - 1) - count(*) FILTER (stayed) AS n_left,
       sum(greatest(xval, 0)) AS created, sum(mcend) AS mcend,
       count(*) - count(*) FILTER (sector != 'Not recorded' AND country != 'Not recorded') AS n_unlabelled
FROM released AS own GROUP BY year
