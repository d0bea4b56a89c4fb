-- The mean of each currency's non-null rates per month.
SELECT currency, month_date, avg(rate_to_eur) AS mean_rate
FROM dated_rates
WHERE rate_to_eur IS NOT NULL AND month_date IS NOT NULL
GROUP BY ALL
