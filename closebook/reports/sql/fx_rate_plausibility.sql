-- Rates that cannot be right.
WITH medians AS (
    SELECT currency, median(rate_to_eur) AS median_rate
    FROM dated_rates
    WHERE rate_to_eur > 0 AND month_date IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT r.currency, month_date AS fx_month_date, rate_to_eur,
       CASE WHEN rate_to_eur <= 0 THEN 'not_positive'
            WHEN r.currency = 'EUR' AND rate_to_eur != 1 THEN 'eur_not_one'
            WHEN rate_to_eur NOT BETWEEN median_rate / 2 AND median_rate * 2 THEN 'far_from_median'
       END AS issue,
       median_rate, coalesce(e.ledger_rows, 0) AS ledger_rows,
       coalesce(e.total_amount, 0) AS total_amount
FROM dated_rates r
LEFT JOIN medians m ON m.currency = r.currency
LEFT JOIN currency_exposure e ON e.currency = r.currency AND e.ledger_month = r.month_date
WHERE issue IS NOT NULL AND r.currency IS NOT NULL AND month_date IS NOT NULL
