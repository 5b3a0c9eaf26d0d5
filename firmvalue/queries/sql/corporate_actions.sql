-- The quotes whose factors differ from the issue's previous quote.
WITH kept AS (
    SELECT *, prccd * trfd / ajexdi AS adj
    FROM daily_quotes
    WHERE curcdd IS NOT NULL AND prccd >= 0.01 AND NOT isnan(prccd) AND ajexdi >= 0.01 AND NOT isnan(ajexdi)
      AND trfd >= 0.01 AND NOT isnan(trfd)
    QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate ORDER BY prccd, ajexdi, trfd, curcdd) = 1
)
SELECT later.gvkey, later.iid, later.datadate, earlier.datadate AS prev_date,
       earlier.ajexdi / later.ajexdi AS split_ratio, later.trfd / earlier.trfd - 1 AS payout,
       CASE WHEN later.curcdd = earlier.curcdd THEN later.adj / earlier.adj - 1 END AS total_return
FROM kept AS later
ASOF JOIN kept AS earlier
  ON earlier.gvkey = later.gvkey AND earlier.iid = later.iid AND later.datadate > earlier.datadate
WHERE later.ajexdi != earlier.ajexdi OR later.trfd != earlier.trfd
