-- Month texts and currencies on several rate rows.
SELECT DISTINCT month AS fx_month, currency,
       count(*) OVER (PARTITION BY month, currency) AS rate_count
FROM fx_rates
QUALIFY rate_count > 1
