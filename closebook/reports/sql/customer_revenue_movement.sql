-- Each quarter's revenue bridged from the one before.
WITH active AS (
    SELECT customer_account_id AS customer, date_trunc('quarter', ledger_date)::DATE AS q,
           fsum(revenue) AS amount
    FROM reported_lines
    WHERE customer_account_id IS NOT NULL AND ledger_date IS NOT NULL
    GROUP BY ALL
    HAVING fsum(revenue) >= 0.005
), carried AS (
    SELECT customer, (q + INTERVAL 3 MONTH)::DATE AS q, amount AS opening FROM active
), moves AS (
    SELECT q, amount, opening, q = min(q) OVER (PARTITION BY customer) AS is_first
    FROM active FULL JOIN carried USING (customer, q)
), quarters AS (
    SELECT unnest(generate_series(min(q), max(q), INTERVAL 3 MONTH))::DATE AS q FROM active
)
SELECT q AS quarter_start,
       coalesce(fsum(opening), 0) AS opening_eur,
       coalesce(fsum(amount) FILTER (is_first), 0) AS new_eur,
       coalesce(fsum(amount) FILTER (opening IS NULL AND NOT is_first), 0) AS returning_eur,
       coalesce(fsum(amount - opening) FILTER (amount > opening), 0) AS expansion_eur,
       coalesce(fsum(opening - amount) FILTER (amount < opening), 0) AS contraction_eur,
       coalesce(fsum(opening) FILTER (amount IS NULL), 0) AS lost_eur,
       coalesce(fsum(amount), 0) AS closing_eur
FROM quarters LEFT JOIN moves USING (q)
GROUP BY q
