-- The ten CRM customers with the highest net.
SELECT row_number() OVER (ORDER BY round(revenue - expense, 6) DESC, c.id)::INTEGER AS net_rank,
       salesforce_customer_id, c.name AS customer_name, c.billing_country,
       revenue AS revenue_eur, expense AS expense_eur, revenue - expense AS net_eur,
       row_count AS mart_rows
FROM crm_customer_totals
JOIN salesforce_customers c ON c.id = salesforce_customer_id
QUALIFY net_rank <= 10
