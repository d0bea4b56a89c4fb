-- Each territory by business unit.
WITH cells AS (
    SELECT territory_id, business_unit_id, fsum(revenue) AS revenue_eur,
           fsum(expense) AS expense_eur, fsum(revenue) - fsum(expense) AS net_eur
    FROM reported_lines
    GROUP BY ALL
)
SELECT *, net_eur / nullif(revenue_eur, 0) AS net_margin,
       expense_eur / nullif(sum(expense_eur) OVER (PARTITION BY territory_id), 0) AS expense_share,
       sum(net_eur) OVER unit / nullif(sum(revenue_eur) OVER unit, 0) AS unit_margin
FROM cells
WINDOW unit AS (PARTITION BY business_unit_id)
