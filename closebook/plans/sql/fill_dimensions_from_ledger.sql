-- The five code tables after the ledger's missing codes are added.
WITH known(dimension, code, number) AS (
    SELECT 'entity_code', entity_code, NULL::DOUBLE FROM entity_codes
    UNION ALL SELECT 'territory', territory, NULL FROM territories
    UNION ALL SELECT 'business_unit', business_unit, NULL FROM business_units
    UNION ALL SELECT 'consolidation_group', consolidation_group, NULL FROM consolidation_groups
    UNION ALL SELECT 'ix_code', NULL, ix_code FROM ix_codes
)
SELECT coalesce(k.dimension, u.dimension) AS dimension, coalesce(k.code, u.code) AS code,
       coalesce(k.number, u.number) AS ix_code, k.dimension IS NULL AS is_new,
       coalesce(u.ledger_rows, 0) AS ledger_rows
FROM known k
FULL JOIN distinct_dimension_keys u
  ON u.dimension = k.dimension
 AND u.code IS NOT DISTINCT FROM k.code AND u.number IS NOT DISTINCT FROM k.number
