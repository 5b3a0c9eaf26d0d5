-- The company-years by company, ranked.
WITH lifetimes AS (
    SELECT gvkey, last(conm ORDER BY year) AS conm, last(loc ORDER BY year) AS loc,
           last(gsubind ORDER BY year) AS gsubind, sum(xval ORDER BY year) AS xval, sum(ler) AS ler,
           first(mcbeg ORDER BY year) AS mcbeg, last(mcend ORDER BY year) AS mcend,
           min(year) AS first_year, max(year) AS last_year, sum(nmo)::BIGINT AS nmo
    FROM build_company_years GROUP BY gvkey
)
SELECT *, exp(ler / nullif(last_year - first_year, 0)) - 1 AS er, sum(xval) OVER best_first AS cum_xval,
       row_number() OVER best_first AS value_rank
FROM lifetimes WINDOW best_first AS (ORDER BY xval DESC, gvkey)
