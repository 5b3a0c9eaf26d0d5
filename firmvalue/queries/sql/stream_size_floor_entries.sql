-- Each company's first quote at or above the floor.
SELECT gvkey, min(datadate) AS entry_date, first(iid ORDER BY datadate, iid) AS entry_iid, max(cap) AS peak_cap
FROM (SELECT own.*, prccd / usdconv * if(isnan(cshoc), NULL, cshoc) / 1e9 AS cap
      FROM daily_quotes AS own JOIN daily_usd_rates AS rate ON curcd = curcdd AND rate.datadate = own.datadate)
WHERE tpci = '0' AND qunit = 1 AND prccd >= 0.01 AND NOT isnan(prccd) AND cap >= 0.1 GROUP BY gvkey
