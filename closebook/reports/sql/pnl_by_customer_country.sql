SELECT customer_country, count(DISTINCT customer_account_id) AS customer_count,
       sum(revenue) AS revenue_eur, sum(expense) AS expense_eur,
       revenue_eur - expense_eur AS net_eur, net_eur / nullif(revenue_eur, 0) AS net_margin
FROM reported_lines LEFT JOIN customer_dimension USING (customer_account_id)
GROUP BY customer_country
