-- The latest twenty years by the sector in the lookup and the sector in which the company ends.
WITH kept AS (
    SELECT gvkey, xval, sector, first(sector) OVER (PARTITION BY gvkey ORDER BY year DESC) AS to_sector,
           IF(gsubind IS NULL, 'Not recorded',
              (SELECT max(s.sector) FROM sectors AS s WHERE s.gics4d = own.gics4d)) AS from_sector
    FROM label_company_years AS own WHERE year >= (SELECT max(year) - 19 FROM published_years)
)
SELECT from_sector, to_sector,
       CASE WHEN sector IS DISTINCT FROM to_sector THEN 'moved'
            WHEN from_sector IS DISTINCT FROM to_sector THEN 'relabelled' ELSE 'unchanged' END AS cause,
       count(*) AS n_rows, count(DISTINCT gvkey) AS nco, sum(xval) AS xval
FROM kept GROUP BY ALL
