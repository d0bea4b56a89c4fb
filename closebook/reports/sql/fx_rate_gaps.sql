-- Posted activity without a rate, valued at the last known one.
SELECT e.*, r.month_date AS fallback_month, r.mean_rate AS fallback_rate,
       e.total_amount * r.mean_rate AS estimated_eur
FROM currency_exposure e
ASOF LEFT JOIN mean_rates r ON r.currency = e.currency AND e.ledger_month >= r.month_date
WHERE r.month_date IS DISTINCT FROM e.ledger_month
