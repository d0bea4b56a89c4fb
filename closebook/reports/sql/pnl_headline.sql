-- The mart's size, period and totals.
SELECT (SELECT count(*) FROM pnl_monthly) AS mart_rows,
       min(pnl_month) AS first_month, max(pnl_month) AS last_month,
       count(DISTINCT pnl_month) AS month_count,
       coalesce(fsum(revenue), 0) AS revenue_eur, coalesce(fsum(expense), 0) AS expense_eur,
       revenue_eur - expense_eur AS net_eur, net_eur / nullif(revenue_eur, 0) AS net_margin
FROM reported_lines
