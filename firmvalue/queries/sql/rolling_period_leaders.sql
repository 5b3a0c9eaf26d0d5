-- Ten companies from either end of every period.
WITH periods AS (
    SELECT year_from, year_from + unnest([4, 9, 19]) AS year_to
    FROM (SELECT unnest(generate_series(min(year), max(year)))::INT AS year_from FROM published_years)
), ranked AS (
    SELECT year_from, year_to, gvkey, sum(xval) AS total, count(*) AS n_years,
           rank() OVER (PARTITION BY year_from, year_to ORDER BY sum(xval) DESC) AS from_top,
           rank() OVER (PARTITION BY year_from, year_to ORDER BY sum(xval)) AS from_bottom
    FROM periods JOIN published_years ON year BETWEEN year_from AND year_to
    WHERE year_to <= (SELECT max(year) FROM published_years) GROUP BY 1, 2, 3
)
SELECT year_from, year_to, gvkey, if(from_top <= 10, 'Top', 'Bottom') AS tb,
       if(from_top <= 10, from_top, from_bottom) AS place, total AS xval, n_years
FROM ranked WHERE from_top <= 10 OR from_bottom <= 10
