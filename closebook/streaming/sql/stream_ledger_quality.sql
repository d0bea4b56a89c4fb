-- The quarantine once the whole ledger has arrived.
WITH orphans AS (
    SELECT ledger_id AS id, list(column_name) AS names FROM check_relationships GROUP BY ALL
), flagged AS (
    SELECT id AS ledger_id,
           id IN (SELECT ledger_id FROM check_not_null WHERE model = 'ledger') AS missing_value,
           coalesce('journal_id' IN names, false) AS unknown_journal,
           coalesce('account_code' IN names, false) AS unknown_account,
           coalesce(list_has_any(names, ['entity_code', 'territory', 'business_unit',
                                         'consolidation_group', 'ix_code']), false)
               AS unknown_dimension,
           l.date IS NOT NULL AND l.currency IS NOT NULL AND (
               SELECT count(*) != 1 OR count(rate_to_eur) != 1 FROM dated_rates r
               WHERE r.currency = l.currency AND r.month_date = date_trunc('month', l.date)
           ) AS bad_rate
    FROM ledger l LEFT JOIN orphans USING (id)
)
SELECT * FROM flagged
WHERE missing_value OR unknown_journal OR unknown_account OR unknown_dimension OR bad_rate
