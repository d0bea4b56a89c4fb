-- Customers' results after overhead is shared by revenue within entity and month.
WITH cells AS (
    SELECT entity_id, pnl_month, customer_account_id, fsum(revenue) AS earned,
           fsum(expense) AS spent,
           if(customer_account_id IS NOT NULL AND earned >= 0.005, earned, NULL) AS basis
    FROM reported_lines
    GROUP BY entity_id, pnl_month, customer_account_id
), shared AS (
    SELECT *, basis / sum(basis) OVER pool
              * sum(if(customer_account_id IS NULL, spent, 0)) OVER pool AS overhead
    FROM cells
    WINDOW pool AS (PARTITION BY entity_id, pnl_month)
)
SELECT customer_account_id, fsum(earned) AS revenue_eur, fsum(spent) AS direct_expense_eur,
       coalesce(fsum(overhead), 0) AS overhead_eur,
       revenue_eur - direct_expense_eur - overhead_eur AS loaded_net_eur
FROM shared
WHERE customer_account_id IS NOT NULL
GROUP BY customer_account_id
