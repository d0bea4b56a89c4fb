WITH converted AS (
    SELECT id, journal_id, date,
           amount * (SELECT avg(rate_to_eur) FROM dated_rates r
                     WHERE r.currency = l.currency
                       AND r.month_date = date_trunc('month', l.date)::DATE) AS amount_eur
    FROM ledger l
    WHERE journal_id IS NOT NULL
)
SELECT coalesce(j.journal_id, c.journal_id) AS journal_id, j.journal_id IS NOT NULL AS has_header,
       j.source_system, j.status AS journal_status, count(c.id) AS ledger_rows,
       count(c.id) - count(c.amount_eur) AS unconverted_rows,
       coalesce(sum(c.amount_eur), 0) AS total_eur,
       min(c.date) AS first_ledger_date, max(c.date) AS last_ledger_date
FROM journal_entries j FULL JOIN converted c ON c.journal_id = j.journal_id
GROUP BY ALL
