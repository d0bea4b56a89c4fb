-- Net before and after the sixth day of the following month.
WITH timed AS (
    SELECT *, coalesce(posted_at >= pnl_month + INTERVAL 1 MONTH + INTERVAL 5 DAY, false) AS late
    FROM reported_lines
    WHERE pnl_month IS NOT NULL
)
SELECT entity_id, pnl_month,
       fsum(if(late, 0, revenue - expense)) AS net_at_close_eur,
       fsum(if(late, revenue - expense, 0)) AS late_net_eur,
       fsum(revenue - expense) AS final_net_eur,
       count(*) FILTER (late) AS late_lines,
       (max(posted_at::DATE - ledger_date) FILTER (late))::INTEGER AS max_lag_days
FROM timed
GROUP BY ALL
