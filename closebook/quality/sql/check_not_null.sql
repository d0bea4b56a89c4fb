-- Ledger rows and lines that are null in a required column.
WITH flags AS (
    UNPIVOT (
        SELECT 'ledger' AS model, id AS ledger_id,
               COLUMNS(* EXCLUDE (id, account_number, is_adjustment_entry, is_manual)) IS NULL
        FROM ledger
    ) ON COLUMNS(* EXCLUDE (model, ledger_id)) INTO NAME column_name VALUE is_missing
    UNION ALL BY NAME
    UNPIVOT (
        SELECT 'lines' AS model, ledger_id,
               COLUMNS(['account_type', 'is_pl_account', 'ledger_date', 'amount_original_currency',
                        'rate_to_eur', 'amount_eur']) IS NULL
        FROM ledger_posted_eur
    ) ON COLUMNS(* EXCLUDE (model, ledger_id)) INTO NAME column_name VALUE is_missing
)
SELECT model, column_name, ledger_id, count(*) AS null_rows FROM flags WHERE is_missing GROUP BY ALL
