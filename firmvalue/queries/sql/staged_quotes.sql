-- Both staged feeds under common column names.
SELECT gvkey, iid, 'na' AS feed, datadate, conm, loc, gsubind,
       curcdm AS curcd, prccm AS prcc, trfm AS trf, cshom AS csho, ajexm AS ajex
FROM stage_monthly_feed
UNION ALL
SELECT gvkey, iid, 'global', datadate, conm, loc, gsubind, curcdd, prccd, trfd, cshoc, ajexdi FROM stage_global_feed
