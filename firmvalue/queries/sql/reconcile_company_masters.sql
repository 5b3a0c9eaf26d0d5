-- Companies in both masters, then those in one only.
SELECT gvkey, CASE WHEN name_differs OR industry_differs OR loc_differs THEN 'differs' ELSE 'same' END AS status,
       * EXCLUDE (gvkey)
FROM (SELECT gvkey, na.conm, na.gsubind, na.loc, na.conm IS DISTINCT FROM world.conm AS name_differs,
             na.gsubind IS DISTINCT FROM world.gsubind AS industry_differs,
             na.loc IS DISTINCT FROM world.loc AS loc_differs
      FROM na_companies AS na JOIN global_companies AS world USING (gvkey))
UNION ALL
SELECT gvkey, 'na_only', conm, gsubind, loc, NULL, NULL, NULL FROM na_companies ANTI JOIN global_companies USING (gvkey)
UNION ALL
SELECT gvkey, 'global_only', conm, gsubind, loc, NULL, NULL, NULL
FROM global_companies ANTI JOIN na_companies USING (gvkey)
