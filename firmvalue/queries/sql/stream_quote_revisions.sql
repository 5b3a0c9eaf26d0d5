-- The latest change of each quote.
SELECT gvkey, iid, datadate, rev_id, op, curcdm, prccm, ajexm, trfm, cshom,
       count(DISTINCT rev_id) OVER (PARTITION BY gvkey, iid, datadate) AS n_changes
FROM quote_revisions
QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate ORDER BY revised_at DESC, rev_id DESC) = 1
