-- Each account number across CRM, ERP and ledger.
WITH numbers(n) AS (
    SELECT account_number FROM salesforce_customers
    UNION SELECT account_number FROM business_central_global_customers
    UNION SELECT account_number FROM ledger
), counted AS (
    SELECT n AS customer_account_id,
           (SELECT count(*) FROM salesforce_customers WHERE account_number = n) AS crm_records,
           (SELECT count(*) FROM business_central_global_customers WHERE account_number = n)
               AS erp_records,
           (SELECT count(*) FROM ledger WHERE account_number = n) AS ledger_rows
    FROM numbers
    WHERE n IS NOT NULL
)
SELECT *,
       CASE WHEN crm_records > 0 AND erp_records > 0 THEN 'both'
            WHEN crm_records > 0 THEN 'crm_only'
            WHEN erp_records > 0 THEN 'erp_only'
            ELSE 'ledger_only' END AS presence,
       (SELECT bool_or(billing_country != country_code)
        FROM salesforce_customers JOIN business_central_global_customers USING (account_number)
        WHERE account_number = customer_account_id) AS country_conflict
FROM counted
