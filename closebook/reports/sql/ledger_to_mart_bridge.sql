-- The fate of every ledger row.
WITH fates AS (
    SELECT pnl_month, fsum(amount_eur) AS repeated, avg(amount_eur) AS once,
           CASE WHEN NOT has_journal THEN 'no_journal'
                WHEN status IS DISTINCT FROM 'posted' THEN 'not_posted'
                WHEN known IS NULL THEN 'unknown_account'
                WHEN is_pl_account IS NOT TRUE THEN 'not_pl'
                WHEN coalesce(account_type, '') NOT IN ('Revenue', 'Expense') THEN 'other_type'
                WHEN count(amount_eur) = 0 THEN 'unconverted'
                ELSE 'reported' END AS fate
    FROM looked_up_lines
    LEFT JOIN (SELECT account_code AS known FROM accounts) ON known = gl_account_id
    GROUP BY ledger_id, pnl_month, has_journal, status, known, is_pl_account, account_type
)
SELECT pnl_month AS ledger_month, fate, count(*) AS ledger_rows,
       fsum(repeated) FILTER (fate = 'reported') AS reported_eur,
       fsum(once) FILTER (fate = 'reported') AS once_eur
FROM fates
GROUP BY pnl_month, fate
