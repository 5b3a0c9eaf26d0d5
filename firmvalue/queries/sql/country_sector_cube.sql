-- Totals at all eight grains.
SELECT ['ycs', 'yc', 'ys', 'y', 'cs', 'c', 's', 'all'][1 + grouping(year, country, sector)] AS grain,
       year, country, sector, coalesce(sum(xval) FILTER (xval > 0), 0) AS created,
       coalesce(sum(xval) FILTER (xval < 0), 0) AS destroyed, count(*) AS n_rows, count(DISTINCT gvkey) AS nco
FROM label_company_years GROUP BY CUBE (year, country, sector) HAVING count(*) > 0
