-- The cross rates that follow from the staged rates.
SELECT own.tocurd AS curcd, own.datadate,
       CASE WHEN own.exratd > 0 AND usd.exratd > 0 THEN own.exratd / usd.exratd END AS usdconv
FROM stage_fx_rates AS own LEFT JOIN stage_fx_rates AS usd ON usd.datadate = own.datadate AND usd.tocurd = 'USD'
