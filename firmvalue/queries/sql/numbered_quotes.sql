-- The chosen quotes with the number of their month among the observed months.
SELECT *, (dense_rank() OVER (ORDER BY month) - 1)::INT AS monthno FROM company_month_quotes
