-- One rate per currency and date: its greatest positive rate over the dollar's.
WITH best AS (
    SELECT tocurd, datadate, max(exratd) AS rate FROM fx_rates WHERE exratd > 0 AND NOT isnan(exratd) GROUP BY ALL
)
SELECT own.tocurd AS curcd, own.datadate, own.rate / usd.rate AS usdconv
FROM best AS own JOIN best AS usd ON usd.datadate = own.datadate AND usd.tocurd = 'USD'
