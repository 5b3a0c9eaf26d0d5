-- Split-adjusted prices by issue, currency and month.
SELECT gvkey, iid, curcdd, strftime(datadate, '%Y%m')::INT AS month, max(datadate) AS last_day,
       first(price ORDER BY datadate, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
       first(price ORDER BY datadate DESC, price) AS close_price, count(DISTINCT datadate) AS n_days
FROM (SELECT *, prccd / ajexdi AS price FROM daily_quotes)
WHERE curcdd IS NOT NULL AND prccd >= 0.01 AND NOT isnan(prccd) AND ajexdi >= 0.01 AND NOT isnan(ajexdi) GROUP BY ALL
