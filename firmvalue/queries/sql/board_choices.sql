-- The ordered choices of each control.
WITH bounds AS (SELECT min(year) AS low, max(year) AS high FROM published_years)
SELECT unnest(['sector', 'country']) AS facet, 0 AS position, 'All' AS choice
UNION ALL
SELECT 'sector', (row_number() OVER (ORDER BY last(gics4d ORDER BY gvkey, year), sector NULLS LAST))::INT, sector
FROM label_company_years GROUP BY sector
UNION ALL
SELECT 'country', (row_number() OVER (ORDER BY sum(mcend) DESC, country))::INT, country
FROM label_company_years GROUP BY country
UNION ALL
SELECT 'year_range', unnest([0, 1]), unnest([low, high])::VARCHAR FROM bounds
UNION ALL
SELECT 'default_period', unnest([0, 1]), unnest([greatest(low, high - 19), high])::VARCHAR FROM bounds
