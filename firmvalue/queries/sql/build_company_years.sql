-- The panel by company and year.
SELECT gvkey, month // 100 AS year, last(conm ORDER BY month) AS conm, last(loc ORDER BY month) AS loc,
       last(gsubind ORDER BY month) AS gsubind, sum(xval ORDER BY month) AS xval, sum(ler) AS ler,
       first(mcbeg ORDER BY month) AS mcbeg, last(mcend ORDER BY month) AS mcend, count(*) AS nmo
FROM monthly_value_panel GROUP BY ALL
