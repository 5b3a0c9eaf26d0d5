-- The panel by unbroken run of months.
SELECT gvkey, min(month) AS first_month, max(month) AS last_month, count(*) AS n_months,
       first(mcadj * (1 + mkttsr) ORDER BY month) AS opening, last(mcend * delta ORDER BY month) AS closing,
       sum(xval_cash) AS cash, sum(xval) AS xval
FROM (SELECT *, monthno - row_number() OVER (PARTITION BY gvkey ORDER BY month) AS spell FROM monthly_value_panel)
GROUP BY gvkey, spell
