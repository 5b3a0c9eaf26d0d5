-- Ten names from either end.
SELECT *, CASE WHEN count(*) OVER () <= 20 THEN NULL WHEN rank() OVER (ORDER BY xval DESC) <= 10 THEN 'Top'
               WHEN rank() OVER (ORDER BY xval) <= 10 THEN 'Bottom' END AS tb
FROM recent_name_totals
QUALIFY tb IS NOT NULL OR count(*) OVER () <= 20
