-- The leaderboard's rows numbered upwards within each end.
SELECT tb AS panel, (row_number() OVER (PARTITION BY tb ORDER BY xval, name NULLS LAST))::INT AS bar, name, xval
FROM company_leaderboard
