WITH amounts AS (
    SELECT j.posted_by, printf('%.0f', floor(abs(l.amount)))[1]::INTEGER AS first_digit
    FROM ledger l JOIN journal_entries j USING (journal_id)
    WHERE j.status = 'posted' AND abs(l.amount) >= 1
), digits AS (
    SELECT posted_by, digit, count(*) AS ledger_rows,
           avg((first_digit = digit)::INTEGER) - log10(1 + 1 / digit) AS excess
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM amounts)
    GROUP BY posted_by, digit
)
SELECT posted_by, ledger_rows, avg(abs(excess)) AS mean_deviation,
       arg_max(digit, excess)::INTEGER AS overused_digit, max(excess) AS excess_share
FROM digits
GROUP BY ALL
