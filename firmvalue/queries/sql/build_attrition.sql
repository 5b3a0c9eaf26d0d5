-- The first rule that each raw quote fails.
WITH quotes AS (
    SELECT 'na' AS feed, own.gvkey, datadate, curcdm AS curcd, prccm AS prcc, ajexm AS ajex, trfm AS trf, cshom AS csho,
           primiss = 'P' AND tpci = '0' AND cshom > 0 AND NOT isnan(cshom) AS flagged,
           master.gvkey IS NOT NULL AS known, loc
    FROM monthly_quotes AS own LEFT JOIN na_companies AS master ON master.gvkey = own.gvkey
    UNION ALL
    SELECT 'global', own.gvkey, datadate, curcdd, prccd, ajexdi, trfd, cshoc,
           monthend = 1 AND tpci = '0' AND qunit = 1, master.gvkey IS NOT NULL, loc
    FROM daily_quotes AS own LEFT JOIN global_companies AS master ON master.gvkey = own.gvkey
)
SELECT feed, year(quotes.datadate)::INT AS year,
       CASE WHEN (flagged AND quotes.datadate BETWEEN '1998-12-01' AND '2025-01-01') IS NOT TRUE THEN 'not_extracted'
            WHEN NOT known THEN 'no_company'
            WHEN rated.curcd IS NULL THEN 'no_rate'
            WHEN gvkey IN (FROM excluded_companies) THEN 'excluded_company'
            WHEN trim(loc, e' \t') IN (FROM excluded_countries) THEN 'excluded_country'
            WHEN isnan(prcc) IS NOT FALSE OR isnan(ajex) IS NOT FALSE OR isnan(trf) IS NOT FALSE
                 OR isnan(csho) IS NOT FALSE THEN 'incomplete'
            WHEN least(prcc, ajex, trf) < 0.01 THEN 'below_floor'
            WHEN quotes.datadate > '2024-12-31' THEN 'outside_years'
            WHEN gvkey NOT IN (SELECT gvkey FROM company_month_quotes) THEN 'screened_out'
            ELSE 'eligible' END AS reason,
       count(*) AS n_rows, count(DISTINCT gvkey) AS n_companies
FROM quotes
LEFT JOIN (SELECT DISTINCT curcd, datadate FROM staged_cross_rates) AS rated
  ON rated.curcd = trim(quotes.curcd, e' \t') AND rated.datadate = quotes.datadate
GROUP BY 1, 2, 3
