-- Fifty countries from either end, in order.
WITH totals AS (SELECT country, sum(xval) AS xval, count(*) AS n_companies FROM recent_company_totals GROUP BY 1)
SELECT (row_number() OVER (ORDER BY xval DESC, country))::INT AS position, country,
       round(xval, 1) + 0.0 AS value_billions, n_companies
FROM (FROM totals QUALIFY rank() OVER (ORDER BY xval DESC) <= 50 OR rank() OVER (ORDER BY xval) <= 50)
