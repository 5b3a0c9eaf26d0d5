-- The global feed's month ends of ordinary issues with company details; missing values are null.
SELECT gvkey, iid, datadate, if(isnan(ajexdi), NULL, ajexdi) AS ajexdi,
       nullif(nullif(trim(curcdd, e' \t'), ''), 'NA') AS curcdd,
       if(isnan(prccd), NULL, prccd) AS prccd, if(isnan(trfd), NULL, trfd) AS trfd,
       if(isnan(cshoc), NULL, cshoc) AS cshoc, exchg,
       nullif(nullif(trim(fic, e' \t'), ''), 'NA') AS fic,
       nullif(nullif(trim(conm, e' \t'), ''), 'NA') AS conm, gsubind,
       nullif(nullif(trim(loc, e' \t'), ''), 'NA') AS loc, stko
FROM daily_quotes JOIN global_companies USING (gvkey)
WHERE monthend = 1 AND tpci = '0' AND qunit = 1 AND datadate BETWEEN '1998-12-01' AND '2025-01-01'
