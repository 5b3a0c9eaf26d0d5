-- The build with one quote per issue and month.
WITH issue_months AS (
    SELECT *, dense_rank() OVER (ORDER BY month) AS monthno
    FROM clean_usd_quotes WHERE gvkey IN (SELECT gvkey FROM company_month_quotes)
    QUALIFY row_number() OVER (PARTITION BY gvkey, iid, month ORDER BY feed DESC, datadate, mcend, adj) = 1
), issue_returns AS (
    SELECT later.gvkey, later.iid, later.month, earlier.mcend AS mcbeg, later.adj / earlier.adj - 1 AS tsr
    FROM issue_months AS later
    JOIN issue_months AS earlier
      ON earlier.gvkey = later.gvkey AND earlier.iid = later.iid AND earlier.monthno = later.monthno - 1
), market AS (
    SELECT *, product(1 + mkttsr) OVER (ORDER BY month) AS level
    FROM (SELECT month, sum(tsr * mcbeg) / sum(mcbeg) AS mkttsr FROM issue_returns GROUP BY month)
)
SELECT gvkey, month // 100 AS year,
       sum((tsr - mkttsr) * mcbeg * (SELECT level FROM market WHERE month = 201812) / level) AS xval,
       count(DISTINCT iid) AS n_issues, count(*) AS n_returns
FROM issue_returns JOIN market USING (month) GROUP BY 1, 2
