-- The failures of all 74 standard checks.
WITH null_counts AS (
    SELECT 'ledger' AS model, count(*) - count(COLUMNS(
        * EXCLUDE (account_number, is_adjustment_entry, is_manual))) AS '\0' FROM ledger
    UNION ALL BY NAME
    SELECT 'journal_entries' AS model, count(*) - count(COLUMNS(['journal_id', 'status'])) AS '\0'
    FROM journal_entries
    UNION ALL BY NAME
    SELECT 'fx_rates' AS model, count(*) - count(COLUMNS(*)) AS '\0' FROM fx_rates
    UNION ALL BY NAME
    SELECT 'accounts' AS model, count(*) - count(COLUMNS(['account_code', 'is_pl_account'])) AS '\0'
    FROM accounts
    UNION ALL BY NAME
    SELECT 'salesforce_customers' AS model,
           count(*) - count(COLUMNS(['id', 'account_number'])) AS '\0'
    FROM salesforce_customers
    UNION ALL BY NAME
    SELECT 'business_central_global_customers' AS model, count(*) - count(id) AS id
    FROM business_central_global_customers
    UNION ALL BY NAME
    SELECT 'entity_codes' AS model, count(*) - count(entity_code) AS entity_code FROM entity_codes
    UNION ALL BY NAME
    SELECT 'territories' AS model, count(*) - count(territory) AS territory FROM territories
    UNION ALL BY NAME
    SELECT 'business_units' AS model, count(*) - count(business_unit) AS business_unit
    FROM business_units
    UNION ALL BY NAME
    SELECT 'consolidation_groups' AS model,
           count(*) - count(consolidation_group) AS consolidation_group
    FROM consolidation_groups
    UNION ALL BY NAME
    SELECT 'ix_codes' AS model, count(*) - count(ix_code) AS ix_code FROM ix_codes
    UNION ALL BY NAME
    SELECT 'lines' AS model, count(*) - count(COLUMNS([
        'ledger_id', 'account_type', 'ledger_date', 'amount_original_currency', 'rate_to_eur',
        'amount_eur', 'is_pl_account'])) AS '\0'
    FROM ledger_posted_eur
    UNION ALL BY NAME
    SELECT 'mart' AS model, count(*) - count(COLUMNS(* EXCLUDE (salesforce_customer_id))) AS '\0'
    FROM pnl_monthly
), identifying(model, column_name) AS (
    VALUES ('ledger', 'id'), ('journal_entries', 'journal_id'), ('accounts', 'account_code'),
           ('salesforce_customers', 'id'), ('salesforce_customers', 'account_number'),
           ('business_central_global_customers', 'id'), ('entity_codes', 'entity_code'),
           ('territories', 'territory'), ('business_units', 'business_unit'),
           ('consolidation_groups', 'consolidation_group'), ('ix_codes', 'ix_code'),
           ('lines', 'ledger_id')
), referring(column_name) AS (
    VALUES ('journal_id'), ('account_code'), ('entity_code'), ('territory'), ('business_unit'),
           ('consolidation_group'), ('ix_code')
), orphan_counts AS (
    SELECT 'mart' AS model,
           count(*) FILTER (entity_id NOT IN (SELECT entity_code FROM entity_codes)) AS entity_id,
           count(*) FILTER (territory_id NOT IN (SELECT territory FROM territories))
               AS territory_id,
           count(*) FILTER (business_unit_id NOT IN (SELECT business_unit FROM business_units))
               AS business_unit_id,
           count(*) FILTER (
               consolidation_group_id NOT IN (SELECT consolidation_group FROM consolidation_groups)
           ) AS consolidation_group_id,
           count(*) FILTER (ix_code_id NOT IN (SELECT ix_code FROM ix_codes)) AS ix_code_id,
           count(*) FILTER (salesforce_customer_id NOT IN (SELECT id FROM salesforce_customers))
               AS salesforce_customer_id
    FROM pnl_monthly
    UNION ALL BY NAME
    SELECT 'lines' AS model,
           count(*) FILTER (salesforce_customer_id NOT IN (SELECT id FROM salesforce_customers))
               AS salesforce_customer_id
    FROM ledger_posted_eur
), results(model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', name, value
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)))
    UNION ALL
    SELECT model, 'unique', column_name, count(repeated_value)
    FROM identifying LEFT JOIN check_unique USING (model, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'ledger', 'relationships', column_name, count(ledger_id)
    FROM referring LEFT JOIN check_relationships USING (column_name) GROUP BY ALL
    UNION ALL
    SELECT model, 'relationships', name, value
    FROM (UNPIVOT orphan_counts ON COLUMNS(* EXCLUDE (model)))
    UNION ALL
    SELECT 'journal_entries', 'accepted_values', 'status', count(*)
    FROM check_accepted_values WHERE model = 'journal_entries'
    UNION ALL
    SELECT 'accounts', 'accepted_values', 'account_type', count(*)
    FROM check_accepted_values WHERE model = 'accounts'
    UNION ALL SELECT 'fx_rates', 'unique_rate', NULL, count(*) FROM check_fx_rate_unique
    UNION ALL SELECT 'lines', 'no_fanout', NULL, (NOT passed)::BIGINT FROM check_no_fanout
    UNION ALL SELECT 'mart', 'reconciles', NULL, (NOT passed)::BIGINT FROM check_reconciliation
)
SELECT *, failures = 0 AS passed FROM results
