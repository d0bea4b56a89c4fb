-- Amounts more than twenty median deviations from their group's median.
WITH centred AS (
    SELECT id AS ledger_id, account_code, currency, amount,
           median(amount) OVER (PARTITION BY account_code, currency) AS median_amount
    FROM posted_rows
    WHERE account_code IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_code, currency) >= 20
), spread AS (
    SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY account_code, currency)
                  AS median_deviation
    FROM centred
)
SELECT *, (amount - median_amount) / nullif(median_deviation, 0) AS score
FROM spread
WHERE abs(score) > 20
