-- The largest CRM customer's share of matched revenue.
SELECT count(*) AS customer_count, coalesce(sum(row_count), 0)::BIGINT AS mart_rows,
       coalesce(fsum(revenue), 0) AS matched_revenue_eur,
       max(revenue) / nullif(matched_revenue_eur, 0) AS top_customer_share,
       matched_revenue_eur / nullif(mart_rows, 0) AS revenue_per_row_eur
FROM crm_customer_totals
