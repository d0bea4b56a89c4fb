-- The ledger under its business names.
SELECT id AS ledger_id, journal_id, account_code AS gl_account_id,
       account_number AS customer_account_id, entity_code AS entity_id, territory AS territory_id,
       business_unit AS business_unit_id, consolidation_group AS consolidation_group_id,
       ix_code AS ix_code_id, currency AS transaction_currency, date AS ledger_date,
       amount AS amount_original_currency, is_adjustment_entry, is_manual
FROM ledger
