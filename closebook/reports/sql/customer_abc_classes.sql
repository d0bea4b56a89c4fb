-- Account numbers on the cumulative revenue curve.
WITH totals AS (
    SELECT customer_account_id, round(fsum(revenue), 6)::DECIMAL(30, 6) AS amount
    FROM reported_lines
    WHERE customer_account_id IS NOT NULL
    GROUP BY ALL
), curve AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(amount) OVER ranking AS through,
           sum(amount) OVER () AS everything
    FROM totals
    WHERE amount > 0
    WINDOW ranking AS (ORDER BY amount DESC, customer_account_id)
)
SELECT customer_account_id, amount::DOUBLE AS revenue_eur, revenue_rank,
       through::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN (through - amount) * 100 < everything * 80 THEN 'A'
            WHEN (through - amount) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM curve
