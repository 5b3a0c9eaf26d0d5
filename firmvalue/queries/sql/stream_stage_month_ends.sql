-- The distinct month-end quotes with company details; text is unchanged.
SELECT DISTINCT gvkey, iid, datadate, if(isnan(ajexdi), NULL, ajexdi) AS ajexdi, curcdd,
       if(isnan(prccd), NULL, prccd) AS prccd, if(isnan(trfd), NULL, trfd) AS trfd,
       if(isnan(cshoc), NULL, cshoc) AS cshoc, exchg, fic, conm, gsubind, loc, stko
FROM daily_quotes JOIN global_companies USING (gvkey)
WHERE monthend = 1 AND tpci = '0' AND qunit = 1 AND datadate BETWEEN '1998-12-01' AND '2025-01-01'
