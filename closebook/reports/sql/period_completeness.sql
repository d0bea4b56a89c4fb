-- The lines and days of each month.
SELECT pnl_month, count(*) AS ledger_lines, min(ledger_date) AS first_ledger_date,
       max(ledger_date) AS last_ledger_date, count(DISTINCT ledger_date) AS active_days
FROM reported_lines
GROUP BY pnl_month
