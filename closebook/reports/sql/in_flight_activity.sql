-- P&L lines whose journal is not posted.
SELECT pnl_month,
       CASE WHEN NOT has_journal THEN 'no_journal'
            WHEN status IN ('unposted', 'error') THEN status
            ELSE 'other' END AS journal_state,
       count(*) AS ledger_lines, count(DISTINCT journal_id) AS journal_count,
       fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       fsum(revenue) - fsum(expense) AS net_eur
FROM looked_up_lines
WHERE is_pl_account AND status IS DISTINCT FROM 'posted'
GROUP BY ALL
