-- Every return against the market.
SELECT gvkey, month, monthno, conm, loc, gsubind, own.mcbeg, mcend, tsr, mkttsr, delta,
       (tsr - mkttsr) * own.mcbeg * delta AS xval, ln(1 + tsr) - ln(1 + mkttsr) AS ler,
       (1 + tsr) * own.mcbeg - mcend AS cf, ((1 + tsr) * own.mcbeg - mcend) * delta AS xval_cash,
       own.mcbeg * delta AS mcadj
FROM monthly_returns AS own JOIN market_index USING (month)
