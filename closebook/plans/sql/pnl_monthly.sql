-- The monthly mart. A measure is null if all of the row's lines are unconverted ones of its type.
SELECT entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id,
       salesforce_customer_id, pnl_month,
       if(bool_and(amount_eur IS NULL AND account_type IS NOT DISTINCT FROM 'Revenue'),
          NULL, fsum(revenue)) AS revenue_eur,
       if(bool_and(amount_eur IS NULL AND account_type IS NOT DISTINCT FROM 'Expense'),
          NULL, fsum(expense)) AS expense_eur,
       revenue_eur - expense_eur AS net_eur,
       count(*) AS ledger_line_count
FROM reported_lines
GROUP BY entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id,
         salesforce_customer_id, pnl_month
