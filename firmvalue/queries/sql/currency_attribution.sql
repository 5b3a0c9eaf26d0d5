-- Log returns in dollars, of the currency, and in the currency.
SELECT later.gvkey, later.month // 100 AS year, count(*) AS n_months, sum(ln(later.adj / earlier.adj)) AS log_usd,
       sum(ln(earlier.usdconv / later.usdconv)) AS log_fx,
       sum(ln(later.adj * later.usdconv / (earlier.adj * earlier.usdconv))) AS log_local
FROM numbered_quotes AS later
JOIN numbered_quotes AS earlier
  ON earlier.gvkey = later.gvkey AND earlier.iid = later.iid AND earlier.monthno = later.monthno - 1
WHERE earlier.curcd = later.curcd GROUP BY ALL
