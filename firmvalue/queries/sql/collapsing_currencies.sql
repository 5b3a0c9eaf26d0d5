-- Countries quoted in a currency whose year-end dollar rate doubled.
WITH year_ends AS (
    SELECT curcd, year(datadate)::INT AS year, last(usdconv ORDER BY datadate) AS rate FROM daily_usd_rates GROUP BY ALL
)
SELECT later.curcd, later.year, loc, later.rate / earlier.rate AS factor, count(DISTINCT gvkey) AS n_companies,
       coalesce(loc IN (FROM excluded_countries), false) AS excluded
FROM year_ends AS later
JOIN year_ends AS earlier ON earlier.curcd = later.curcd AND earlier.year = later.year - 1
JOIN stage_global_feed ON curcdd = later.curcd AND year(datadate) = later.year
WHERE later.rate / earlier.rate >= 2 GROUP BY 1, 2, 3, 4
