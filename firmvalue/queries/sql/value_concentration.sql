-- The first place at which each side's running total reaches each share.
WITH totals AS (
    SELECT year, gvkey, xval FROM published_years
    UNION ALL SELECT NULL, gvkey, sum(xval) FROM published_years GROUP BY gvkey
), running AS (
    SELECT year, if(xval > 0, 'created', 'destroyed') AS side, row_number() OVER largest_first AS place,
           sum(abs(xval)) OVER largest_first AS reached, count(*) OVER whole AS size, sum(abs(xval)) OVER whole AS total
    FROM totals WHERE xval != 0
    WINDOW whole AS (PARTITION BY year, xval > 0), largest_first AS (whole ORDER BY abs(xval) DESC, gvkey)
)
SELECT year, side, pct, min(place) AS n_needed, max(size) AS n_side, max(total) AS side_total
FROM (SELECT *, unnest([25, 50, 80, 90]) AS pct FROM running) WHERE reached * 100 >= total * pct GROUP BY ALL
