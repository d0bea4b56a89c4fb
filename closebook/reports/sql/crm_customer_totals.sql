-- The mart per CRM customer.
SELECT salesforce_customer_id, coalesce(fsum(revenue_eur), 0) AS revenue,
       coalesce(fsum(expense_eur), 0) AS expense, count(*) AS row_count
FROM pnl_monthly
WHERE salesforce_customer_id IS NOT NULL
GROUP BY ALL
