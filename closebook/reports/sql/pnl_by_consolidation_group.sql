-- Consolidation groups ranked by net.
SELECT consolidation_group_id, fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur, net_eur / nullif(revenue_eur, 0) AS net_margin,
       row_number() OVER (
           ORDER BY round(fsum(revenue) - fsum(expense), 6) DESC, consolidation_group_id NULLS LAST
       )::INTEGER AS net_rank
FROM reported_lines
GROUP BY consolidation_group_id
