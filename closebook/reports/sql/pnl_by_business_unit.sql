-- Business units ranked by net.
SELECT business_unit_id, fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur, net_eur / nullif(revenue_eur, 0) AS net_margin,
       expense_eur / nullif(revenue_eur, 0) AS expense_ratio,
       row_number() OVER (
           ORDER BY round(fsum(revenue) - fsum(expense), 6) DESC, business_unit_id NULLS LAST
       )::INTEGER AS net_rank
FROM reported_lines
GROUP BY business_unit_id
