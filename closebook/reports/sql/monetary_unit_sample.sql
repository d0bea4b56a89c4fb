-- The lines that cover 500 evenly spaced points on the cumulative absolute value.
WITH worth AS (
    SELECT ledger_id, fsum(abs(amount_eur)) AS value_eur,
           round(value_eur * 1e9)::HUGEINT AS billionths
    FROM reported_lines
    GROUP BY ledger_id
    HAVING value_eur > 0
), laid_out AS (
    SELECT *, sum(billionths) OVER (ORDER BY ledger_id) AS upper_end,
           sum(billionths) OVER () AS whole
    FROM worth
), points AS (
    SELECT unnest(range(1, 501)) AS k, (2 * k - 1) * whole AS place
    FROM (SELECT max(whole) AS whole FROM laid_out)
)
SELECT ledger_id, value_eur, count(*)::INTEGER AS hits, min(k)::INTEGER AS first_point
FROM laid_out
JOIN points ON place > (upper_end - billionths) * 1000 AND place <= upper_end * 1000
GROUP BY ALL
