-- All P&L lines against the mart's revenue plus expense, in cents.
WITH totals AS (
    SELECT (SELECT round(sum(amount_eur::DECIMAL(38, 9)), 2)::DOUBLE FROM reported_lines)
               AS expected_total_eur,
           (SELECT round(sum((revenue_eur + expense_eur)::DECIMAL(38, 9)), 2)::DOUBLE
            FROM pnl_monthly) AS actual_total_eur
)
SELECT *, coalesce(expected_total_eur = actual_total_eur, true) AS passed FROM totals
