-- Each feed's preferred quote of a company and month, side by side.
WITH kept AS (
    SELECT * FROM clean_usd_quotes WHERE mcend IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gvkey, month, feed ORDER BY iid, datadate, mcend, adj) = 1
), moves AS (
    SELECT own.*, own.adj / prior.adj - 1 AS tsr
    FROM kept AS own LEFT JOIN kept AS prior
      ON (prior.gvkey, prior.feed, prior.iid) = (own.gvkey, own.feed, own.iid)
     AND prior.month = own.month - IF(own.month % 100 = 1, 89, 1)
)
SELECT gvkey, month, n.iid AS iid_na, g.iid AS iid_global, n.mcend AS cap_na, g.mcend AS cap_global,
       n.tsr AS tsr_na, g.tsr AS tsr_global, g.tsr - n.tsr AS return_gap,
       IF(g.iid < n.iid, 'global', 'na') AS preferred_feed
FROM moves AS n JOIN moves AS g USING (gvkey, month) WHERE n.feed = 'na' AND g.feed = 'global'
