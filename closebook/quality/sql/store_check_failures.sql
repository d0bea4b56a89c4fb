-- Each mart row once for every column check that it fails.
WITH judged AS (
    SELECT unnest([
               {'kind': 'not_null', 'name': 'entity_id', 'fails': entity_id IS NULL},
               ('not_null', 'territory_id', territory_id IS NULL),
               ('not_null', 'business_unit_id', business_unit_id IS NULL),
               ('not_null', 'consolidation_group_id', consolidation_group_id IS NULL),
               ('not_null', 'ix_code_id', ix_code_id IS NULL),
               ('not_null', 'pnl_month', pnl_month IS NULL),
               ('not_null', 'revenue_eur', revenue_eur IS NULL),
               ('not_null', 'expense_eur', expense_eur IS NULL),
               ('not_null', 'net_eur', net_eur IS NULL),
               ('not_null', 'ledger_line_count', ledger_line_count IS NULL),
               ('relationships', 'entity_id',
                entity_id NOT IN (SELECT entity_code FROM entity_codes)),
               ('relationships', 'territory_id',
                territory_id NOT IN (SELECT territory FROM territories)),
               ('relationships', 'business_unit_id',
                business_unit_id NOT IN (SELECT business_unit FROM business_units)),
               ('relationships', 'consolidation_group_id', consolidation_group_id
                NOT IN (SELECT consolidation_group FROM consolidation_groups)),
               ('relationships', 'ix_code_id', ix_code_id NOT IN (SELECT ix_code FROM ix_codes)),
               ('relationships', 'salesforce_customer_id',
                salesforce_customer_id NOT IN (SELECT id FROM salesforce_customers))
           ]) AS verdict, *
    FROM pnl_monthly
)
SELECT verdict.kind AS check_name, verdict.name AS column_name, * EXCLUDE (verdict)
FROM judged
WHERE verdict.fails
