-- Revenue per entity, territory and month.
SELECT entity_id, territory_id, pnl_month, fsum(revenue) AS revenue_eur,
       count(*) FILTER (amount_eur IS NULL) AS unconverted_lines,
       fsum(revenue) / nullif(sum(fsum(revenue)) OVER (PARTITION BY pnl_month), 0) AS month_share
FROM reported_lines
WHERE account_type = 'Revenue'
GROUP BY entity_id, territory_id, pnl_month
