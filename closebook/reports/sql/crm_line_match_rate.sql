-- The share of posted lines with a CRM customer.
SELECT count(*) AS posted_lines, count(salesforce_customer_id) AS matched_lines,
       matched_lines / nullif(posted_lines, 0) AS match_rate
FROM ledger_posted_eur
