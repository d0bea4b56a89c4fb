-- Statement lines for all months of each year that has any.
WITH booked AS (
    SELECT entity_id, account_type, reporting_group, pnl_month, fsum(revenue + expense) AS amount
    FROM reported_lines
    WHERE account_type IN ('Revenue', 'Expense') AND pnl_month IS NOT NULL
    GROUP BY ALL
), seen_from AS (
    SELECT * RENAME (pnl_month AS booked_in),
           make_date(year(pnl_month), unnest(range(1, 13)), 1) AS as_of
    FROM booked
)
SELECT entity_id, account_type, reporting_group, as_of AS pnl_month,
       fsum(if(booked_in = as_of, amount, 0)) AS month_eur,
       fsum(if(booked_in BETWEEN date_trunc('quarter', as_of) AND as_of, amount, 0))
           AS quarter_to_date_eur,
       fsum(if(booked_in <= as_of, amount, 0)) AS year_to_date_eur
FROM seen_from
GROUP BY ALL
