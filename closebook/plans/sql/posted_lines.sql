-- The staged ledger rows of posted journals.
SELECT * FROM stage_ledger
WHERE journal_id IN (SELECT journal_id FROM journal_entries WHERE status = 'posted')
