-- The lookups' codes against the codes in use.
WITH listed AS (
    SELECT 'sectors' AS lookup, gics4d::VARCHAR AS code, count(*) AS entries FROM sectors GROUP BY 2
    UNION ALL SELECT 'countries', loc, count(*) FROM countries GROUP BY 2
), used AS (
    SELECT 'sectors' AS lookup, floor(gsubind / 10000)::INT::VARCHAR AS code, count(*) AS uses, sum(xval) AS total
    FROM published_years GROUP BY 2
    UNION ALL SELECT 'countries', loc, count(*), sum(xval) FROM published_years GROUP BY 2
)
SELECT lookup, code,
       CASE WHEN entries IS NULL THEN 'missing' WHEN entries > 1 THEN 'repeated'
            WHEN uses IS NULL THEN 'unused' END AS problem,
       coalesce(entries, 0) AS n_entries, coalesce(uses, 0) AS n_rows, coalesce(total, 0) AS xval
FROM listed FULL JOIN used USING (lookup, code) WHERE code IS NOT NULL AND problem IS NOT NULL
