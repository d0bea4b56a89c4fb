-- The ten largest expense lines per territory.
WITH expenses AS (
    SELECT territory_id, ledger_id, gl_account_id, ledger_date, fsum(amount_eur) AS expense_eur
    FROM reported_lines
    WHERE account_type = 'Expense' AND amount_eur IS NOT NULL
    GROUP BY ALL
)
SELECT territory_id,
       row_number() OVER (
           PARTITION BY territory_id ORDER BY round(expense_eur, 6) DESC, ledger_id
       )::INTEGER AS expense_rank,
       ledger_id, gl_account_id, ledger_date, expense_eur,
       expense_eur / nullif(sum(expense_eur) OVER (PARTITION BY territory_id), 0) AS territory_share
FROM expenses
QUALIFY expense_rank <= 10
