-- The flagged dates of each issue and month against its last date.
SELECT gvkey, iid, month,
       CASE WHEN n_flagged = 0 THEN 'no_flag' WHEN n_flagged > 1 THEN 'several_flags'
            WHEN first_flagged < last_day THEN 'flag_not_last' END AS problem,
       last_day, n_flagged, first_flagged
FROM (SELECT gvkey, iid, strftime(datadate, '%Y%m')::INT AS month, max(datadate) AS last_day,
             count(DISTINCT datadate) FILTER (monthend = 1) AS n_flagged,
             min(datadate) FILTER (monthend = 1) AS first_flagged
      FROM daily_quotes GROUP BY ALL)
WHERE problem IS NOT NULL
