-- Every name of the company board with its three ranks, before any search.
SELECT name, xval, country, sector, rank() OVER (ORDER BY xval DESC) AS overall_rank,
       rank() OVER (PARTITION BY country ORDER BY xval DESC) AS country_rank,
       rank() OVER (PARTITION BY sector ORDER BY xval DESC) AS sector_rank
FROM recent_name_totals
