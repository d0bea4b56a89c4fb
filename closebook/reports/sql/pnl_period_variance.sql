-- Net against one and twelve months earlier.
WITH months AS (
    SELECT entity_id, territory_id, pnl_month, fsum(revenue - expense) AS net_eur
    FROM reported_lines
    WHERE pnl_month IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.net_eur AS prior_month_net_eur, y.net_eur AS prior_year_net_eur,
       m.net_eur - p.net_eur AS month_change_eur, m.net_eur - y.net_eur AS year_change_eur
FROM months m
LEFT JOIN months p
  ON (p.entity_id, p.territory_id) IS NOT DISTINCT FROM (m.entity_id, m.territory_id)
 AND p.pnl_month + INTERVAL 1 MONTH = m.pnl_month
LEFT JOIN months y
  ON (y.entity_id, y.territory_id) IS NOT DISTINCT FROM (m.entity_id, m.territory_id)
 AND y.pnl_month + INTERVAL 12 MONTH = m.pnl_month
