-- The published table as it comes back from CSV.
SELECT gvkey, year, nullif(nullif(trim(conm, e' \t'), ''), 'NA') AS conm,
       nullif(nullif(trim(loc, e' \t'), ''), 'NA') AS loc, gsubind, xval, ler, mcbeg, mcend, nmo
FROM published_years
