-- Revenue at the rates of twelve months earlier.
SELECT entity_id, pnl_month, fsum(amount_eur) AS revenue_eur,
       fsum(amount_original_currency * coalesce(mean_rate, rate_to_eur)) AS constant_revenue_eur,
       count(*) FILTER (mean_rate IS NULL) AS lines_without_base
FROM reported_lines
LEFT JOIN mean_rates
  ON currency = transaction_currency AND month_date + INTERVAL 12 MONTH = pnl_month
WHERE account_type = 'Revenue' AND amount_eur IS NOT NULL
GROUP BY ALL
