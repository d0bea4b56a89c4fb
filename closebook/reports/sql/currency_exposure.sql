-- Posted rows and amounts per currency and month.
SELECT currency, ledger_month, count(*) AS ledger_rows, coalesce(fsum(amount), 0) AS total_amount
FROM posted_rows
WHERE currency IS NOT NULL AND ledger_month IS NOT NULL
GROUP BY ALL
