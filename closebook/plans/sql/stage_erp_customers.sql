-- ERP records under their business names.
SELECT * RENAME (id AS business_central_customer_id, account_number AS customer_account_id,
                 currency AS customer_currency)
FROM business_central_global_customers
