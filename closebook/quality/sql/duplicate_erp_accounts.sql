-- Account numbers on several ERP records.
SELECT e.account_number AS customer_account_id, count(*) AS record_count,
       count(DISTINCT currency) AS currency_count, count(DISTINCT country_code) AS country_count,
       (SELECT count(*) FROM ledger l WHERE l.account_number = e.account_number) AS ledger_rows
FROM business_central_global_customers e
WHERE e.account_number IS NOT NULL
GROUP BY e.account_number
HAVING count(*) > 1
