-- Each vendor rate over each dollar rate of its date.
SELECT own.tocurd AS curcd, own.datadate,
       CASE WHEN own.exratd > 0 AND NOT isnan(own.exratd) AND usd.exratd > 0 AND NOT isnan(usd.exratd)
            THEN own.exratd / usd.exratd END AS usdconv
FROM fx_rates AS own LEFT JOIN fx_rates AS usd ON usd.datadate = own.datadate AND usd.tocurd = 'USD'
