-- Headers per sliding week and source system once all have arrived.
WITH windows AS (
    SELECT *, posted_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM journal_entries
    WHERE posted_at IS NOT NULL
)
SELECT window_start, source_system, count(*) AS journal_count,
       count(*) FILTER (status = 'posted') AS posted_count,
       count(*) FILTER (status = 'unposted') AS unposted_count,
       count(*) FILTER (status = 'error') AS error_count,
       journal_count - posted_count - unposted_count - error_count AS other_count,
       error_count / journal_count AS error_rate
FROM windows
GROUP BY window_start, source_system
