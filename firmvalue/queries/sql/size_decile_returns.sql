-- Each month's companies in ten classes by opening cap.
SELECT month, decile, count(*) AS nco, sum(mcbeg) AS mcbeg, sum(tsr * mcbeg) / sum(mcbeg) AS weighted_return,
       avg(tsr) AS equal_return, sum(xval) AS xval
FROM (SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY printf('%.11e', mcbeg)::DOUBLE, gvkey) - 1)
                        // count(*) OVER (PARTITION BY month))::INT AS decile
      FROM monthly_value_panel WHERE mcbeg > 0)
GROUP BY ALL
