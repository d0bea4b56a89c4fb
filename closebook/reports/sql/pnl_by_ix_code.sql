-- Intercompany codes ranked by net.
WITH codes AS (
    SELECT ix_code_id, coalesce(fsum(revenue_eur), 0) AS revenue,
           coalesce(fsum(expense_eur), 0) AS expense, count(*) AS mart_rows
    FROM pnl_monthly
    GROUP BY ix_code_id
)
SELECT ix_code_id, revenue AS revenue_eur, expense AS expense_eur, revenue - expense AS net_eur,
       mart_rows,
       row_number() OVER (
           ORDER BY round(revenue - expense, 6) DESC, ix_code_id NULLS LAST
       )::INTEGER AS net_rank
FROM codes
