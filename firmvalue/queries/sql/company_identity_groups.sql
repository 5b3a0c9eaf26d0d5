-- The least id that each id can reach through shared names.
WITH RECURSIVE named AS (
    SELECT gvkey, conm[1] || lower(conm[2:30]) AS name
    FROM (SELECT gvkey, conm FROM published_years UNION SELECT gvkey, conm FROM na_companies
          UNION SELECT gvkey, conm FROM global_companies)
), reach AS (
    SELECT gvkey, gvkey AS reached FROM named
    UNION
    SELECT reach.gvkey, other.gvkey
    FROM reach JOIN named ON named.gvkey = reached JOIN named AS other ON other.name = named.name AND named.name != ''
)
SELECT gvkey, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(coalesce(total, 0)) OVER (PARTITION BY group_id) AS group_xval
FROM (SELECT gvkey, min(reached) AS group_id FROM reach GROUP BY gvkey)
LEFT JOIN (SELECT gvkey, sum(xval) AS total FROM published_years GROUP BY gvkey) USING (gvkey)
