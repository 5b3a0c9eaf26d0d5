-- Those totals merged by display name.
SELECT conm[1] || lower(conm[2:30]) AS name, sum(xval) AS xval, last(conm ORDER BY gvkey) AS conm,
       first(first_year ORDER BY gvkey) AS first_year, last(last_year ORDER BY gvkey) AS last_year,
       last(country ORDER BY gvkey) AS country, last(sector ORDER BY gvkey) AS sector
FROM recent_company_totals GROUP BY 1
