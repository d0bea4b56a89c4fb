-- Monthly totals with subtotals by group, entity and region.
SELECT pnl_month,
       (3 - grouping(consolidation_group_id) - grouping(entity_id) - grouping(region))::INTEGER
           AS depth,
       consolidation_group_id, entity_id, region,
       fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur, net_eur / nullif(revenue_eur, 0) AS net_margin
FROM reported_lines
LEFT JOIN territories ON territory = territory_id
GROUP BY pnl_month, ROLLUP (consolidation_group_id, entity_id, region)
