-- P&L on deleted, inactive or not yet created master data.
WITH issues AS (
    SELECT pnl_month, revenue, expense,
           unnest([if(c.is_deleted, 'deleted_customer', NULL),
                   if(NOT x.is_active, 'inactive_ix_code', NULL),
                   if(ledger_date < x.created_date, 'before_ix_created', NULL),
                   if(ledger_date < e.created_at, 'before_entity_created', NULL)]) AS issue
    FROM reported_lines
    LEFT JOIN salesforce_customers c ON c.id = salesforce_customer_id
    LEFT JOIN ix_codes x ON x.ix_code = ix_code_id
    LEFT JOIN entity_codes e ON e.entity_code = entity_id
)
SELECT issue, pnl_month, count(*) AS ledger_lines, fsum(revenue) AS revenue_eur,
       fsum(expense) AS expense_eur, revenue_eur - expense_eur AS net_eur
FROM issues
WHERE issue IS NOT NULL
GROUP BY issue, pnl_month
