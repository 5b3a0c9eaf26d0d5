-- Each company's totals over the latest twenty years.
SELECT gvkey, sum(xval ORDER BY year) AS xval, min(year) AS first_year, max(year) AS last_year,
       last(conm ORDER BY year) AS conm, last(country ORDER BY year) AS country, last(sector ORDER BY year) AS sector
FROM label_company_years WHERE year >= (SELECT max(year) - 19 FROM published_years) GROUP BY gvkey
