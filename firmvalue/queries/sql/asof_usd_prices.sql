-- Each quote with the latest rate, if that is at most a week old.
SELECT gvkey, iid, own.datadate, curcdd,
       CASE WHEN own.datadate - rate.datadate <= 7 THEN rate.datadate END AS rate_date,
       CASE WHEN own.datadate - rate.datadate <= 7 THEN rate.usdconv END AS usdconv,
       CASE WHEN own.datadate - rate.datadate <= 7 THEN if(isnan(prccd), NULL, prccd) / rate.usdconv END AS prc
FROM daily_quotes AS own ASOF LEFT JOIN daily_usd_rates AS rate ON curcd = curcdd AND own.datadate >= rate.datadate
