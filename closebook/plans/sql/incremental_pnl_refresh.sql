-- The mart by month, before and after taking in the journals posted from December 2025 on.
WITH mart_rows AS (
    SELECT pnl_month, fsum(revenue) AS revenue, fsum(expense) AS expense,
           bool_or(coalesce(posted_at >= TIMESTAMP '2025-12-01', false)) AS has_new_line,
           bool_or(coalesce(posted_at < TIMESTAMP '2025-12-01', true)) AS has_old_line
    FROM reported_lines
    GROUP BY entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id,
             salesforce_customer_id, pnl_month
)
SELECT pnl_month, bool_or(has_new_line) AS replaced,
       count(*) FILTER (has_old_line) AS rows_before, count(*) AS rows_after,
       fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur
FROM mart_rows
GROUP BY pnl_month
