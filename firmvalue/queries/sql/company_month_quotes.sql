-- The preferred quote of each month, for companies whose peak cap is known and large enough.
SELECT gvkey, month, iid, feed, datadate, conm, loc, gsubind, curcd, usdconv, mcend, adj
FROM clean_usd_quotes
WHERE gvkey IN (SELECT gvkey FROM clean_usd_quotes GROUP BY gvkey HAVING max(mcend) >= 0.1 AND count(mcend) = count(*))
QUALIFY row_number() OVER (PARTITION BY gvkey, month ORDER BY iid, feed DESC, datadate, mcend, adj, usdconv, curcd) = 1
