-- References on ledger rows that have no parent.
WITH unmatched(ledger_id, column_name, orphan_code, orphan_ix_code) AS (
    SELECT id, 'journal_id', journal_id, NULL::DOUBLE
    FROM ledger ANTI JOIN journal_entries USING (journal_id)
    UNION ALL SELECT id, 'account_code', account_code, NULL
    FROM ledger ANTI JOIN accounts USING (account_code)
    UNION ALL SELECT id, 'entity_code', entity_code, NULL
    FROM ledger ANTI JOIN entity_codes USING (entity_code)
    UNION ALL SELECT id, 'territory', territory, NULL
    FROM ledger ANTI JOIN territories USING (territory)
    UNION ALL SELECT id, 'business_unit', business_unit, NULL
    FROM ledger ANTI JOIN business_units USING (business_unit)
    UNION ALL SELECT id, 'consolidation_group', consolidation_group, NULL
    FROM ledger ANTI JOIN consolidation_groups USING (consolidation_group)
    UNION ALL SELECT id, 'ix_code', NULL, ix_code
    FROM ledger ANTI JOIN ix_codes USING (ix_code)
)
SELECT * FROM unmatched WHERE orphan_code IS NOT NULL OR orphan_ix_code IS NOT NULL
