-- Ten names from either end, among the ids present at both ends of the period.
WITH survivors AS (
    SELECT conm[1] || lower(conm[2:30]) AS name, sum(xval) AS xval, last(conm ORDER BY gvkey) AS conm,
           min(first_year) AS first_year, max(last_year) AS last_year,
           last(country ORDER BY gvkey) AS country, last(sector ORDER BY gvkey) AS sector
    FROM recent_company_totals
    WHERE first_year = (SELECT greatest(min(year), max(year) - 19) FROM published_years)
      AND last_year = (SELECT max(year) FROM published_years)
    GROUP BY 1
)
SELECT *, CASE WHEN count(*) OVER () <= 20 THEN NULL WHEN rank() OVER (ORDER BY xval DESC) <= 10 THEN 'Top'
               WHEN rank() OVER (ORDER BY xval) <= 10 THEN 'Bottom' END AS tb
FROM survivors
QUALIFY tb IS NOT NULL OR count(*) OVER () <= 20
