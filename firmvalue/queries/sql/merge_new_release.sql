-- The built years from 2020 on, and the published rows of all other years.
SELECT *, 'rebuilt' AS origin FROM build_company_years WHERE year >= 2020
UNION ALL
SELECT *, 'published' FROM published_years WHERE year NOT IN (SELECT year FROM build_company_years WHERE year >= 2020)
