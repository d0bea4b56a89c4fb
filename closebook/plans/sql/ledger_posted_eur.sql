-- The line-level fact.
SELECT * EXCLUDE (has_journal, status, posted_at, pnl_month, revenue, expense)
FROM looked_up_lines
WHERE status = 'posted'
