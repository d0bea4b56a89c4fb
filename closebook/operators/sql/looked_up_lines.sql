-- Every ledger row, posted or not, once for each matching rate and CRM record.
-- revenue and expense are the EUR amount if it is known and of that type, and 0 otherwise.
SELECT l.id AS ledger_id, l.journal_id, l.account_code AS gl_account_id,
       l.account_number AS customer_account_id, l.entity_code AS entity_id,
       l.territory AS territory_id, l.business_unit AS business_unit_id,
       l.consolidation_group AS consolidation_group_id, l.ix_code AS ix_code_id,
       c.id AS salesforce_customer_id, l.currency AS transaction_currency,
       a.account_type, a.reporting_group, l.date AS ledger_date,
       l.amount AS amount_original_currency, r.rate_to_eur,
       l.amount * r.rate_to_eur AS amount_eur,
       a.is_pl_account, l.is_adjustment_entry, l.is_manual,
       j.journal_id IS NOT NULL AS has_journal, j.status, j.posted_at,
       date_trunc('month', l.date)::DATE AS pnl_month,
       coalesce(CASE WHEN a.account_type = 'Revenue' THEN amount_eur END, 0) AS revenue,
       coalesce(CASE WHEN a.account_type = 'Expense' THEN amount_eur END, 0) AS expense
FROM ledger l
LEFT JOIN journal_entries j ON j.journal_id = l.journal_id
LEFT JOIN accounts a ON a.account_code = l.account_code
LEFT JOIN salesforce_customers c ON c.account_number = l.account_number
LEFT JOIN dated_rates r
  ON r.currency = l.currency AND r.month_date = date_trunc('month', l.date)::DATE
