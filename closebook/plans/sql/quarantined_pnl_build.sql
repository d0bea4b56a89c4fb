-- The mart of the lines that are converted, classified, fully referenced and not repeated.
WITH sound AS (
    SELECT * FROM reported_lines
    WHERE account_type IN ('Revenue', 'Expense')
      AND entity_id IN (SELECT entity_code FROM entity_codes)
      AND territory_id IN (SELECT territory FROM territories)
      AND business_unit_id IN (SELECT business_unit FROM business_units)
      AND consolidation_group_id IN (SELECT consolidation_group FROM consolidation_groups)
      AND ix_code_id IN (SELECT ix_code FROM ix_codes)
    QUALIFY count(*) OVER (PARTITION BY ledger_id) = 1 AND amount_eur IS NOT NULL
)
SELECT entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id,
       salesforce_customer_id, pnl_month,
       fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       fsum(revenue) - fsum(expense) AS net_eur, count(*) AS ledger_line_count
FROM sound
GROUP BY ALL
