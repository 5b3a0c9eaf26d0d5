-- The build against the published rows, in the years that both have.
SELECT gvkey, year,
       CASE WHEN was.nmo IS NULL THEN 'added' WHEN built.nmo IS NULL THEN 'dropped'
            WHEN abs(built.xval - was.xval) > 1e-6 OR built.nmo != was.nmo THEN 'changed' ELSE 'same' END AS status,
       was.xval AS xval_old, built.xval AS xval_new, coalesce(built.xval, 0) - coalesce(was.xval, 0) AS drift,
       CASE WHEN was.nmo IS NOT NULL AND built.nmo IS NOT NULL
            THEN was.loc IS DISTINCT FROM built.loc OR was.gsubind IS DISTINCT FROM built.gsubind END AS relabelled
FROM published_years AS was FULL JOIN build_company_years AS built USING (gvkey, year)
WHERE year IN (SELECT year FROM published_years INTERSECT SELECT year FROM build_company_years)
