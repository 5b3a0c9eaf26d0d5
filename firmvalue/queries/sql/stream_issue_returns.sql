-- Dollar returns between an issue's consecutive calendar months.
WITH kept AS (
    SELECT gvkey, iid, date_trunc('month', own.datadate) AS start, prccm / usdconv * cshom / 1e9 AS cap,
           prccm / usdconv * trfm / ajexm AS adj
    FROM monthly_quotes AS own JOIN daily_usd_rates AS rate ON curcd = curcdm AND rate.datadate = own.datadate
    WHERE cshom > 0 AND NOT isnan(cshom) AND prccm >= 0.01 AND NOT isnan(prccm) AND trfm >= 0.01 AND NOT isnan(trfm)
      AND ajexm >= 0.01 AND NOT isnan(ajexm)
    QUALIFY row_number() OVER (PARTITION BY gvkey, iid, start ORDER BY own.datadate, cap, adj) = 1
)
SELECT gvkey, iid, strftime(start, '%Y%m')::INT AS month, earlier.cap AS mcbeg, later.adj / earlier.adj - 1 AS tsr
FROM kept AS later
JOIN (SELECT * REPLACE (start + INTERVAL 1 MONTH AS start) FROM kept) AS earlier USING (gvkey, iid, start)
