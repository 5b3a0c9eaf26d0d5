-- The correlation of two mid-ranks within each sector.
WITH companies AS (
    SELECT last(sector ORDER BY year) AS sector, round(sum(xval), 9) AS dollars, round(sum(ler), 9) AS rate
    FROM label_company_years GROUP BY gvkey
), ranks AS (
    SELECT sector,
           rank() OVER (PARTITION BY sector ORDER BY dollars DESC)
               + (count(*) OVER (PARTITION BY sector, dollars) - 1) / 2 AS by_value,
           rank() OVER (PARTITION BY sector ORDER BY rate DESC)
               + (count(*) OVER (PARTITION BY sector, rate) - 1) / 2 AS by_return
    FROM companies
)
SELECT sector, count(*) AS nco, nullif(corr(by_value, by_return), 'NaN') AS rho,
       count(*) FILTER (by_value <= 10 AND by_return <= 10) AS top_overlap
FROM ranks GROUP BY sector
