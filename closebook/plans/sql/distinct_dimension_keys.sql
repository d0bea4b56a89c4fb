-- The dimension codes in the ledger, with their rows.
WITH used(dimension, code, number) AS (
    SELECT 'entity_code', entity_code, NULL::DOUBLE FROM ledger
    UNION ALL SELECT 'territory', territory, NULL FROM ledger
    UNION ALL SELECT 'business_unit', business_unit, NULL FROM ledger
    UNION ALL SELECT 'consolidation_group', consolidation_group, NULL FROM ledger
    UNION ALL SELECT 'ix_code', NULL, ix_code FROM ledger
)
SELECT *, count(*) AS ledger_rows FROM used
WHERE code IS NOT NULL OR number IS NOT NULL
GROUP BY ALL
