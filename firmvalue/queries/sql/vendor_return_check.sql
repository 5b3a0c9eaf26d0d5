-- Computed against stated returns of consecutive calendar months.
WITH kept AS (
    SELECT gvkey, iid, date_trunc('month', datadate) AS start, curcdm, if(isnan(trt1m), NULL, trt1m) AS stated,
           prccm * trfm / ajexm AS adj
    FROM monthly_quotes
    WHERE curcdm IS NOT NULL AND prccm >= 0.01 AND NOT isnan(prccm) AND trfm >= 0.01 AND NOT isnan(trfm)
      AND ajexm >= 0.01 AND NOT isnan(ajexm)
    QUALIFY row_number() OVER (PARTITION BY gvkey, iid, start
                               ORDER BY datadate, prccm, trfm, ajexm, curcdm, stated NULLS LAST) = 1
)
SELECT gvkey, iid, strftime(later.start, '%Y%m')::INT AS month, 100 * (later.adj / earlier.adj - 1) AS computed,
       later.stated AS trt1m
FROM kept AS later
JOIN (SELECT * REPLACE (start + INTERVAL 1 MONTH AS start) FROM kept) AS earlier USING (gvkey, iid, curcdm, start)
WHERE abs(round(computed - later.stated, 6)) > 0.5
