SELECT customer_account_id, l.* EXCLUDE (customer_account_id), c.id AS salesforce_customer_id
FROM stage_ledger l LEFT JOIN salesforce_customers c ON c.account_number = l.customer_account_id
