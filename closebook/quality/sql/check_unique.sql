-- Repeated values in the twelve columns that should identify a row.
WITH checked(model, column_name, repeated_value) AS (
    SELECT 'ledger', 'id', id FROM ledger
    UNION ALL SELECT 'journal_entries', 'journal_id', journal_id FROM journal_entries
    UNION ALL SELECT 'accounts', 'account_code', account_code FROM accounts
    UNION ALL SELECT 'salesforce_customers', 'id', id FROM salesforce_customers
    UNION ALL SELECT 'salesforce_customers', 'account_number', account_number::VARCHAR
              FROM salesforce_customers
    UNION ALL SELECT 'business_central_global_customers', 'id', id
              FROM business_central_global_customers
    UNION ALL SELECT 'entity_codes', 'entity_code', entity_code FROM entity_codes
    UNION ALL SELECT 'territories', 'territory', territory FROM territories
    UNION ALL SELECT 'business_units', 'business_unit', business_unit FROM business_units
    UNION ALL SELECT 'consolidation_groups', 'consolidation_group', consolidation_group
              FROM consolidation_groups
    UNION ALL SELECT 'ix_codes', 'ix_code', regexp_replace(ix_code::VARCHAR, '[.]0$', '')
              FROM ix_codes
    UNION ALL SELECT 'lines', 'ledger_id', ledger_id FROM ledger_posted_eur
)
SELECT *, count(*) AS row_count FROM checked
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
