-- The raw ledger rows of posted journals.
SELECT l.*, j.posted_at, date_trunc('month', l.date)::DATE AS ledger_month
FROM ledger l
JOIN journal_entries j ON j.journal_id = l.journal_id AND j.status = 'posted'
