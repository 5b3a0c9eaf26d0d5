-- The North American feed's primary ordinary issues with company details; missing values are null.
SELECT gvkey, iid, datadate, if(isnan(ajexm), NULL, ajexm) AS ajexm,
       nullif(nullif(trim(curcdm, e' \t'), ''), 'NA') AS curcdm,
       if(isnan(prccm), NULL, prccm) AS prccm, if(isnan(trfm), NULL, trfm) AS trfm,
       if(isnan(trt1m), NULL, trt1m) AS trt1m, cshom, exchg,
       nullif(nullif(trim(fic, e' \t'), ''), 'NA') AS fic,
       nullif(nullif(trim(conm, e' \t'), ''), 'NA') AS conm, gsubind,
       nullif(nullif(trim(loc, e' \t'), ''), 'NA') AS loc, stko
FROM monthly_quotes JOIN na_companies USING (gvkey)
WHERE primiss = 'P' AND tpci = '0' AND cshom > 0 AND NOT isnan(cshom) AND datadate BETWEEN '1998-12-01' AND '2025-01-01'
