-- Unrevised quotes, and the latest change of each revised one unless it is a withdrawal.
SELECT * FROM monthly_quotes ANTI JOIN quote_revisions USING (gvkey, iid, datadate)
UNION ALL
SELECT * EXCLUDE (rev_id, revised_at, op)
FROM (FROM quote_revisions
      QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate ORDER BY revised_at DESC, rev_id DESC) = 1)
WHERE op != 'D'
