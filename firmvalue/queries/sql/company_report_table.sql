-- Fifty names from either end, in order.
SELECT (row_number() OVER (ORDER BY xval DESC, name NULLS LAST))::INT AS position, name AS company_name,
       round(xval, 1) + 0.0 AS value_billions, country, sector, first_year AS from_year, last_year AS to_year
FROM (FROM recent_name_totals QUALIFY rank() OVER (ORDER BY xval DESC) <= 50 OR rank() OVER (ORDER BY xval) <= 50)
