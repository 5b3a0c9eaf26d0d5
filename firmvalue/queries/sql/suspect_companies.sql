-- Months in which price or share count moves more than fourfold.
SELECT gvkey, count(*) FILTER (price_jump) AS price_jumps, count(*) FILTER (share_jump) AS share_jumps,
       min(month) AS first_month, sum(abs(xval)) AS xval_at_stake
FROM (SELECT *, round(1 + tsr, 6) NOT BETWEEN 0.25 AND 4 AS price_jump,
             mcbeg > 0 AND mcend > 0 AND round(mcend / ((1 + tsr) * mcbeg), 6) NOT BETWEEN 0.25 AND 4 AS share_jump
      FROM monthly_value_panel)
WHERE price_jump OR share_jump GROUP BY gvkey
