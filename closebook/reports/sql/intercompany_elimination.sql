-- Group results without the revenue that other entities' expense on the same code can match.
WITH sides AS (
    SELECT consolidation_group_id, pnl_month, ix_code_id, entity_id,
           greatest(fsum(revenue), 0) AS charged, greatest(fsum(expense), 0) AS borne
    FROM reported_lines
    WHERE entity_id IS NOT NULL
      AND ix_code_id IN (SELECT ix_code FROM ix_codes
                         WHERE is_active AND category IN ('Service', 'Product'))
      AND consolidation_group_id IN (SELECT consolidation_group FROM consolidation_groups
                                     WHERE group_type = 'Internal')
    GROUP BY ALL
), per_code AS (
    SELECT consolidation_group_id, pnl_month, ix_code_id,
           sum(charged) AS all_charged, sum(borne) AS all_borne,
           least(sum(charged), sum(borne), sum(charged + borne) - max(charged + borne)) AS paired
    FROM sides
    GROUP BY ALL
), eliminated AS (
    SELECT consolidation_group_id, pnl_month, fsum(paired) AS amount,
           fsum(all_charged - paired) AS open_revenue, fsum(all_borne - paired) AS open_expense
    FROM per_code
    GROUP BY ALL
)
SELECT consolidation_group_id, pnl_month,
       fsum(revenue) AS gross_revenue_eur, fsum(expense) AS gross_expense_eur,
       coalesce(any_value(amount), 0) AS eliminated_eur,
       gross_revenue_eur - eliminated_eur AS consolidated_revenue_eur,
       gross_expense_eur - eliminated_eur AS consolidated_expense_eur,
       gross_revenue_eur - gross_expense_eur AS net_eur,
       coalesce(any_value(open_revenue), 0) AS unmatched_revenue_eur,
       coalesce(any_value(open_expense), 0) AS unmatched_expense_eur
FROM reported_lines
LEFT JOIN eliminated USING (consolidation_group_id, pnl_month)
GROUP BY consolidation_group_id, pnl_month
