-- Each model's result when a failure stops all that depends on it.
WITH checked AS (
    SELECT model, count(*) AS run, count(*) FILTER (NOT passed) AS failed,
           sum(failures)::BIGINT AS found
    FROM quality_report
    GROUP BY model
), gated AS (
    SELECT *,
           bool_or(failed > 0 AND model IN (
               'ledger', 'journal_entries', 'fx_rates', 'accounts', 'salesforce_customers'
           )) OVER () AS inputs_failed,
           bool_or(failed > 0 AND model = 'lines') OVER () AS lines_failed,
           model IN ('lines', 'mart') AND inputs_failed OR model = 'mart' AND lines_failed
               AS skipped
    FROM checked
)
SELECT model,
       CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, 0, run) AS checks_run, if(skipped, 0, failed) AS checks_failed,
       if(skipped, 0, found) AS failures
FROM gated
