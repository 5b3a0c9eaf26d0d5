-- The published rows with their labels.
SELECT own.*, coalesce(floor(gsubind / 10000)::INT, 9999) AS gics4d,
       CASE WHEN gsubind IS NULL THEN 'Not recorded'
            WHEN floor(gsubind / 10000) = 2540 THEN 'Media & Entertainment'
            WHEN floor(gsubind / 10000) = 4040 THEN 'Real Estate'
            ELSE (SELECT max(s.sector) FROM sectors AS s WHERE s.gics4d = floor(own.gsubind / 10000)) END AS sector,
       coalesce((SELECT max(c.country) FROM countries AS c WHERE c.loc = own.loc), 'Not recorded') AS country
FROM published_years AS own
