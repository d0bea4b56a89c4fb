WITH crm AS (
    SELECT DISTINCT ON (account_number) * FROM salesforce_customers
    WHERE account_number IS NOT NULL
    ORDER BY account_number, is_deleted IS TRUE, id
), erp AS (
    SELECT DISTINCT ON (account_number) * FROM business_central_global_customers
    WHERE account_number IS NOT NULL
    ORDER BY account_number, id
)
SELECT account_number AS customer_account_id, crm.id AS salesforce_customer_id,
       erp.id AS business_central_customer_id, name AS customer_name,
       coalesce(billing_country, country_code) AS customer_country, currency AS customer_currency
FROM crm FULL JOIN erp USING (account_number)
