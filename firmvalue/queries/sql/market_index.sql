-- The cap-weighted market return, compounded.
WITH months AS (
    SELECT month, sum(mcbeg) AS mcbeg, sum(usdtsr) AS usdtsr, sum(usdtsr) / sum(mcbeg) AS mkttsr
    FROM monthly_returns GROUP BY month
), compounded AS (
    SELECT *, ln(1 + mkttsr) AS lmkttsr, sum(ln(1 + mkttsr)) OVER so_far AS lmktex,
           product(1 + mkttsr) OVER so_far AS mktindex,
           lead(mcbeg) OVER so_far / first_value(mcbeg) OVER so_far AS mcindex
    FROM months WINDOW so_far AS (ORDER BY month)
)
SELECT *, (SELECT mktindex FROM compounded WHERE month = 201812) / mktindex AS delta FROM compounded
