-- CRM records under their business names.
SELECT id AS salesforce_customer_id, account_number AS customer_account_id, name AS customer_name,
       * EXCLUDE (id, account_number, name, is_deleted), is_deleted
FROM salesforce_customers
