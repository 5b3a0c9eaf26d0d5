-- The usable quotes, once for each cross rate of their date.
SELECT gvkey, iid, feed, datadate, strftime(datadate, '%Y%m')::INT AS month, conm, loc, gsubind, curcd, usdconv,
       prcc / usdconv AS prc, prcc / usdconv * csho / 1e9 AS mcend, prcc / usdconv * trf / ajex AS adj
FROM staged_quotes JOIN staged_cross_rates USING (curcd, datadate)
WHERE gvkey NOT IN (FROM excluded_companies) AND (loc IS NULL OR loc NOT IN (FROM excluded_countries))
  AND csho IS NOT NULL AND prcc >= 0.01 AND ajex >= 0.01 AND trf >= 0.01
  AND datadate BETWEEN '1998-12-01' AND '2024-12-31'
