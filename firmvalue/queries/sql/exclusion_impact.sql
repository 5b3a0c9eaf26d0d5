-- Each company's months against the market of all other companies.
WITH shifted AS (
    SELECT gvkey, mkttsr, delta, coalesce(sum(mcbeg) OVER rivals, 0) AS rest,
           IF(rest = 0, 0, sum(tsr * mcbeg) OVER rivals / rest - mkttsr) AS shift
    FROM monthly_value_panel
    WINDOW rivals AS (PARTITION BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT gvkey, count(*) AS n_months, max(abs(shift)) AS max_shift,
       product((1 + mkttsr + shift) / (1 + mkttsr)) AS index_ratio, sum(abs(shift * rest * delta)) AS xval_moved
FROM shifted GROUP BY gvkey
