-- All pairs of a country and industry, and the best three of each company.
WITH series AS (
    SELECT gvkey, month, ler, last_value(loc) OVER life AS home, last_value(floor(gsubind / 10000)) OVER life AS trade
    FROM monthly_value_panel
    WINDOW life AS (PARTITION BY gvkey ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), pairs AS (
    SELECT own.gvkey, peer.gvkey AS peer_gvkey, count(*) AS n_months, corr(own.ler, peer.ler) AS correlation
    FROM series AS own JOIN series AS peer USING (home, trade, month)
    WHERE own.gvkey != peer.gvkey GROUP BY 1, 2
    HAVING count(*) >= 24 AND min(own.ler) < max(own.ler) AND min(peer.ler) < max(peer.ler)
)
SELECT gvkey, (row_number() OVER (PARTITION BY gvkey ORDER BY round(correlation, 12) DESC, peer_gvkey))::INT AS place,
       peer_gvkey, n_months, correlation
FROM pairs QUALIFY place <= 3
