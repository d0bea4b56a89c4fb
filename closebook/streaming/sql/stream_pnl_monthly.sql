-- The totals once the whole ledger has arrived.
SELECT entity_id, territory_id, pnl_month, fsum(revenue) AS revenue_eur,
       fsum(expense) AS expense_eur, fsum(revenue) - fsum(expense) AS net_eur,
       count(*) AS ledger_line_count
FROM reported_lines
GROUP BY ALL
