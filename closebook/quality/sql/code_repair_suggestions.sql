WITH used AS (
    UNPIVOT (SELECT account_code, entity_code, territory, business_unit, consolidation_group,
                    currency FROM ledger)
    ON COLUMNS(*) INTO NAME column_name VALUE code
), known (column_name, code) AS (
    SELECT 'account_code', account_code FROM accounts
    UNION SELECT 'entity_code', entity_code FROM entity_codes
    UNION SELECT 'territory', territory FROM territories
    UNION SELECT 'business_unit', business_unit FROM business_units
    UNION SELECT 'consolidation_group', consolidation_group FROM consolidation_groups
    UNION SELECT 'currency', currency FROM fx_rates
), orphans AS (
    SELECT column_name, code AS orphan_code, count(*) AS ledger_rows
    FROM used ANTI JOIN known USING (column_name, code)
    GROUP BY ALL
)
SELECT o.*, CASE WHEN count(k.code) = 1 THEN min(k.code) END AS suggested_code
FROM orphans o
LEFT JOIN known k
  ON k.column_name = o.column_name
 AND ltrim(upper(trim(k.code, ' ')), '0') = ltrim(upper(trim(o.orphan_code, ' ')), '0')
GROUP BY ALL
