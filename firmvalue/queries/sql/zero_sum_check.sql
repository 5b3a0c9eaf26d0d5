-- Each published year's total against its tolerance.
SELECT year, count(*) AS n_rows, fsum(xval) AS total, fsum(abs(xval)) AS gross,
       abs(fsum(xval)) < greatest(1e-10, 1e-12 * fsum(abs(xval))) AS ok
FROM published_years GROUP BY year
