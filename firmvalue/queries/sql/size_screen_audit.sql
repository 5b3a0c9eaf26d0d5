-- Each company's greatest cap, which is unknown if any of its caps is.
SELECT gvkey, if(count(mcend) = count(*), max(mcend), NULL) AS peak_cap,
       CASE WHEN peak_cap IS NULL THEN 'unvalued' WHEN peak_cap >= 0.1 THEN 'admitted' ELSE 'too_small' END AS verdict
FROM clean_usd_quotes GROUP BY gvkey
