-- Every exchange rate; missing values are null.
SELECT datadate, nullif(nullif(trim(tocurd, e' \t'), ''), 'NA') AS tocurd, if(isnan(exratd), NULL, exratd) AS exratd,
       nullif(nullif(trim(exrattpd, e' \t'), ''), 'NA') AS exrattpd
FROM fx_rates
