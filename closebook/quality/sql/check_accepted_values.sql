-- Statuses and account types outside their lists.
SELECT 'journal_entries' AS model, 'status' AS column_name, status AS bad_value,
       count(DISTINCT journal_id) AS row_count, count(id) AS ledger_rows
FROM journal_entries LEFT JOIN ledger USING (journal_id)
WHERE status NOT IN ('posted', 'unposted', 'error')
GROUP BY status
UNION ALL
SELECT 'accounts', 'account_type', account_type, count(DISTINCT account_code), count(id)
FROM accounts LEFT JOIN ledger USING (account_code)
WHERE account_type NOT IN ('Revenue', 'Expense', 'Asset', 'Liability')
GROUP BY account_type
