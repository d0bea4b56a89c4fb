-- Monthly margin changes as mix and rate effects.
WITH months AS (
    SELECT entity_id, pnl_month, fsum(revenue) AS earned,
           1 - fsum(expense) / nullif(fsum(revenue), 0) AS margin
    FROM reported_lines
    GROUP BY ALL
    HAVING fsum(revenue) >= 0.005
), paired AS (
    SELECT m.entity_id, m.pnl_month,
           m.earned / sum(m.earned) OVER (PARTITION BY m.pnl_month) AS revenue_share,
           p.earned / sum(p.earned) OVER (PARTITION BY m.pnl_month) AS prior_share,
           m.margin AS net_margin, p.margin AS prior_margin
    FROM months m
    JOIN months p
      ON p.entity_id IS NOT DISTINCT FROM m.entity_id
     AND p.pnl_month + INTERVAL 1 MONTH = m.pnl_month
)
SELECT *, (revenue_share - prior_share) * prior_margin AS mix_effect,
       revenue_share * (net_margin - prior_margin) AS rate_effect
FROM paired
