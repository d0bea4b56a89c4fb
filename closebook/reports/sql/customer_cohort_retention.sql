WITH active AS (
    SELECT customer_account_id, date_trunc('quarter', ledger_date)::DATE AS quarter_start,
           sum(revenue) AS amount
    FROM reported_lines
    WHERE customer_account_id IS NOT NULL AND ledger_date IS NOT NULL
    GROUP BY ALL
    HAVING sum(revenue) >= 0.005
), starts AS (
    SELECT customer_account_id, min(quarter_start) AS cohort_quarter FROM active GROUP BY ALL
), cells AS (
    SELECT cohort_quarter, quarter_start, count(*) AS active_customers, sum(amount) AS revenue_eur
    FROM active JOIN starts USING (customer_account_id)
    GROUP BY ALL
)
SELECT cells.*, cells.active_customers / opening.active_customers AS customer_retention,
       cells.revenue_eur / opening.revenue_eur AS revenue_retention
FROM cells
JOIN cells opening
  ON opening.cohort_quarter = cells.cohort_quarter AND opening.quarter_start = cells.cohort_quarter
