-- Journal headers under their business names.
SELECT * RENAME (status AS journal_status) FROM journal_entries
