-- The original and the distinct changes of each revised quote, in order.
WITH versions AS (
    SELECT gvkey, iid, datadate,
           (row_number() OVER (PARTITION BY gvkey, iid, datadate ORDER BY revised_at, rev_id))::INT AS version,
           rev_id, revised_at AS valid_from, op = 'D' AS withdrawn, prccm, cshom
    FROM (SELECT DISTINCT * FROM quote_revisions)
    UNION ALL
    SELECT gvkey, iid, datadate, 0, NULL, NULL, false, prccm, cshom
    FROM monthly_quotes SEMI JOIN quote_revisions USING (gvkey, iid, datadate)
    QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
                               ORDER BY if(isnan(prccm), NULL, prccm) NULLS LAST,
                                        if(isnan(cshom), NULL, cshom) NULLS LAST) = 1
)
SELECT gvkey, iid, datadate, version, rev_id, valid_from,
       lead(valid_from) OVER (PARTITION BY gvkey, iid, datadate ORDER BY version) AS valid_to, withdrawn,
       CASE WHEN NOT withdrawn THEN if(isnan(prccm), NULL, prccm) END AS prccm,
       CASE WHEN NOT withdrawn THEN if(isnan(cshom), NULL, cshom) END AS cshom
FROM versions
