-- Each company's regression on the market, and its residuals.
WITH fits AS (
    SELECT gvkey, count(*) AS n_months, regr_intercept(tsr, mkttsr) AS alpha, regr_slope(tsr, mkttsr) AS beta
    FROM monthly_value_panel GROUP BY gvkey HAVING count(*) >= 24 AND count(DISTINCT mkttsr) > 1
)
SELECT gvkey, n_months, alpha, beta, sqrt(sum(pow(tsr - alpha - beta * mkttsr, 2)) / (n_months - 2)) AS residual_vol
FROM fits JOIN monthly_value_panel USING (gvkey) GROUP BY 1, 2, 3, 4
