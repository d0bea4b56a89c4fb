-- The released lines once all rows and headers have arrived.
SELECT id AS ledger_id, journal_id, date AS ledger_date, currency, amount, posted_at,
       (posted_at::DATE - date)::INTEGER AS lag_days
FROM posted_rows
