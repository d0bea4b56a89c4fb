-- Expense per entity, unit and account over revenue, for the entity and for all others.
WITH cells AS (
    SELECT entity_id, business_unit_id, gl_account_id, fsum(expense) AS expense_eur
    FROM reported_lines
    WHERE account_type = 'Expense'
    GROUP BY ALL
), earned AS (
    SELECT entity_id, fsum(revenue) AS amount FROM reported_lines GROUP BY ALL
)
SELECT c.*,
       c.expense_eur / (SELECT nullif(fsum(amount), 0) FROM earned e
                        WHERE e.entity_id IS NOT DISTINCT FROM c.entity_id) AS expense_ratio,
       (SELECT coalesce(fsum(p.expense_eur), 0) FROM cells p
        WHERE p.entity_id IS DISTINCT FROM c.entity_id AND p.gl_account_id = c.gl_account_id
          AND p.business_unit_id IS NOT DISTINCT FROM c.business_unit_id)
       / (SELECT nullif(fsum(amount), 0) FROM earned e
          WHERE e.entity_id IS DISTINCT FROM c.entity_id) AS peer_ratio
FROM cells c
