WITH lags AS (
    SELECT date_trunc('month', l.date)::DATE AS ledger_month, j.source_system, j.posted_at,
           (j.posted_at::DATE - l.date)::INTEGER AS lag_days
    FROM ledger l JOIN journal_entries j USING (journal_id)
    WHERE j.status = 'posted' AND l.date IS NOT NULL AND j.posted_at IS NOT NULL
)
SELECT ledger_month, source_system, count(*) AS ledger_rows,
       avg((posted_at >= ledger_month + INTERVAL '1 month 5 days')::INTEGER) AS late_share,
       list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag_days,
       list(lag_days ORDER BY lag_days)[(count(*) * 95 + 99) // 100] AS p95_lag_days
FROM lags
GROUP BY ledger_month, source_system
