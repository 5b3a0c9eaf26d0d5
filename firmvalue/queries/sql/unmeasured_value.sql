-- Each step between a company's months that has no return, bridged by the least issue quoted at both ends.
WITH steps AS (
    SELECT gvkey, month, lag(month) OVER life AS from_month, lag(mcend) OVER life AS opening,
           IF(iid = lag(iid) OVER life, 'gap', 'issue_change') AS cause
    FROM company_month_quotes WINDOW life AS (PARTITION BY gvkey ORDER BY month)
), issues AS (
    SELECT gvkey, iid, month, first(adj ORDER BY feed DESC, datadate, mcend, adj) AS adj
    FROM clean_usd_quotes GROUP BY ALL
), breaks AS (
    SELECT steps.*,
           (SELECT first(b.adj / a.adj - 1 ORDER BY iid) FROM issues AS a JOIN issues AS b USING (gvkey, iid)
            WHERE a.gvkey = steps.gvkey AND a.month = from_month AND b.month = steps.month) AS tsr,
           (SELECT coalesce(product(1 + mkttsr) - 1, 0) FROM market_index AS m
            WHERE m.month > from_month AND m.month <= steps.month) AS market_return
    FROM steps ANTI JOIN monthly_returns USING (gvkey, month) WHERE from_month IS NOT NULL
)
SELECT gvkey, from_month, month AS to_month, cause, tsr, market_return,
       (tsr - market_return) * opening * delta AS xval_missed
FROM breaks LEFT JOIN market_index USING (month)
