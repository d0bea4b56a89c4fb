-- Mart rows by their number of lines.
SELECT ledger_line_count, count(*) AS mart_rows, count(*) / sum(count(*)) OVER () AS share
FROM pnl_monthly
GROUP BY ledger_line_count
