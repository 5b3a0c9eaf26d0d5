-- Every request's own selection, totals, search and cut.
WITH companies AS (
    SELECT request_id, board, max_rows, search_text, gvkey, sum(xval) AS xval,
           last(CASE board WHEN 'Companies' THEN conm[1] || lower(conm[2:30])
                           WHEN 'Countries' THEN own.country ELSE own.sector END ORDER BY year) AS name
    FROM board_requests AS asked
    JOIN label_company_years AS own
      ON year BETWEEN year_from AND year_to
     AND asked.country IN ('All', own.country) AND asked.sector IN ('All', own.sector)
    WHERE board IN ('Companies', 'Countries', 'Sectors')
    GROUP BY ALL
), found AS (
    SELECT request_id, max_rows, name, sum(xval) AS xval, count(*) AS nco
    FROM companies WHERE search_text = '' OR try(regexp_matches(name, search_text, 'i'))
    GROUP BY ALL
)
SELECT request_id, name, xval, nco,
       CASE WHEN count(*) OVER request <= max_rows THEN NULL
            WHEN rank() OVER (request ORDER BY xval DESC) <= max_rows // 2 THEN 'Top'
            WHEN rank() OVER (request ORDER BY xval) <= max_rows // 2 THEN 'Bottom' END AS tb
FROM found WINDOW request AS (PARTITION BY request_id)
QUALIFY tb IS NOT NULL OR count(*) OVER request <= max_rows
