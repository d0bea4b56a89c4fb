-- Transactions posted more than once.
SELECT account_number, account_code, entity_code, date, currency, amount,
       count(*) AS ledger_rows, count(DISTINCT journal_id) AS journal_count,
       min(id) AS first_ledger_id, amount * (count(*) - 1) AS excess_amount
FROM posted_rows
WHERE date IS NOT NULL AND amount != 0
GROUP BY account_number, account_code, entity_code, date, currency, amount
HAVING count(*) > 1
