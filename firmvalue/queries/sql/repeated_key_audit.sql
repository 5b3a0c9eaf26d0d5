-- Rows and distinct rows per key, in every table.
SELECT * FROM (
    SELECT 'na_companies' AS source, gvkey AS key_text, count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM na_companies AS t GROUP BY 2
    UNION ALL SELECT 'global_companies', gvkey, count(*), count(DISTINCT t) FROM global_companies AS t GROUP BY 2
    UNION ALL SELECT 'monthly_quotes', concat_ws('|', gvkey, iid, datadate), count(*), count(DISTINCT t)
              FROM monthly_quotes AS t GROUP BY 2
    UNION ALL SELECT 'daily_quotes', concat_ws('|', gvkey, iid, datadate), count(*), count(DISTINCT t)
              FROM daily_quotes AS t GROUP BY 2
    UNION ALL SELECT 'fx_rates', concat_ws('|', tocurd, datadate), count(*), count(DISTINCT t)
              FROM fx_rates AS t GROUP BY 2
    UNION ALL SELECT 'sectors', gics4d::VARCHAR, count(*), count(DISTINCT t) FROM sectors AS t GROUP BY 2
    UNION ALL SELECT 'countries', loc, count(*), count(DISTINCT t) FROM countries AS t GROUP BY 2
) WHERE n_rows > 1
