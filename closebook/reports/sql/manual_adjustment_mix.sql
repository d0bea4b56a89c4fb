-- Each month by kind of entry.
WITH kinds AS (
    SELECT pnl_month,
           CASE WHEN is_manual AND is_adjustment_entry THEN 'manual_adjustment'
                WHEN is_manual THEN 'manual'
                WHEN is_adjustment_entry THEN 'adjustment'
                ELSE 'regular' END AS entry_kind,
           count(*) AS ledger_lines, fsum(revenue) AS revenue_eur, fsum(expense) AS expense_eur
    FROM reported_lines
    GROUP BY ALL
)
SELECT *, revenue_eur - expense_eur AS net_eur,
       ledger_lines / sum(ledger_lines) OVER (PARTITION BY pnl_month) AS line_share,
       expense_eur / nullif(sum(expense_eur) OVER (PARTITION BY pnl_month), 0) AS expense_share
FROM kinds
