-- Rates under their business names, with the month as a date.
SELECT month AS fx_month, currency, month_date AS fx_month_date, rate_to_eur FROM dated_rates
