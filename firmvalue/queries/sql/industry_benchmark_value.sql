-- Each return against its industry's, and that against the market's.
SELECT gvkey, month // 100 AS year, sum((tsr - industry_tsr) * mcbeg * delta) AS xval_own,
       sum((industry_tsr - mkttsr) * mcbeg * delta) AS xval_industry
FROM (SELECT *, coalesce(sum(tsr * mcbeg) OVER industry / nullif(sum(mcbeg) OVER industry, 0), mkttsr) AS industry_tsr
      FROM monthly_value_panel WINDOW industry AS (PARTITION BY month, floor(gsubind / 10000)))
GROUP BY ALL
