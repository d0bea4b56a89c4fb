-- Monthly and cumulative activity outside the P&L.
SELECT entity_id, gl_account_id, pnl_month AS ledger_month, count(*) AS ledger_lines,
       coalesce(fsum(amount_eur), 0) AS activity_eur,
       sum(coalesce(fsum(amount_eur), 0)) OVER (
           PARTITION BY entity_id, gl_account_id ORDER BY pnl_month
       ) AS cumulative_eur
FROM looked_up_lines
WHERE status = 'posted' AND NOT is_pl_account AND pnl_month IS NOT NULL
GROUP BY entity_id, gl_account_id, pnl_month
