-- Totals, margin and lines per month.
SELECT pnl_month, fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur, net_eur / nullif(revenue_eur, 0) AS net_margin,
       count(*) AS ledger_lines
FROM reported_lines
GROUP BY pnl_month
