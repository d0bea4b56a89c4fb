-- The mart with and without a CRM customer.
WITH sides AS (
    SELECT salesforce_customer_id IS NOT NULL AS is_matched, count(*) AS mart_rows,
           coalesce(fsum(revenue_eur), 0) AS revenue_eur
    FROM pnl_monthly
    GROUP BY ALL
)
SELECT *, revenue_eur / nullif(sum(revenue_eur) OVER (), 0) AS revenue_share FROM sides
