-- Each currency's result when multiplying and when dividing by the rate.
WITH divided AS (
    SELECT *, coalesce(amount_original_currency / nullif(rate_to_eur, 0), 0) AS inverse
    FROM reported_lines
)
SELECT transaction_currency, count(*) AS ledger_lines,
       fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur,
       fsum(if(account_type = 'Revenue', inverse, 0)) AS inverse_revenue_eur,
       fsum(if(account_type = 'Expense', inverse, 0)) AS inverse_expense_eur,
       inverse_revenue_eur - inverse_expense_eur AS inverse_net_eur
FROM divided
GROUP BY transaction_currency
