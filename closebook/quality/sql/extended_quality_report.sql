WITH counts (model, check_name, column_name, failures) AS (
    SELECT 'fx_rates', 'names_a_month', 'month', count(month)
    FROM dated_rates WHERE month_date IS NULL
    UNION ALL
    SELECT 'fx_rates', 'unique_month', NULL, count(*)
    FROM (SELECT 1 FROM dated_rates WHERE month_date IS NOT NULL AND currency IS NOT NULL
          GROUP BY month_date, currency HAVING count(*) > 1)
    UNION ALL
    SELECT 'fx_rates', 'positive', 'rate_to_eur', count(*) FROM fx_rates WHERE rate_to_eur <= 0
    UNION ALL
    SELECT 'fx_rates', 'eur_is_1', 'rate_to_eur', count(*)
    FROM fx_rates WHERE currency = 'EUR' AND rate_to_eur != 1
    UNION ALL
    SELECT 'accounts', 'not_null', 'account_type', count(*) - count(account_type) FROM accounts
    UNION ALL
    SELECT 'accounts', 'matches_type', 'is_pl_account', count(*)
    FROM accounts WHERE is_pl_account != (account_type IN ('Revenue', 'Expense'))
    UNION ALL
    SELECT 'consolidation_groups', 'relationships', 'lead_entity', count(lead_entity)
    FROM consolidation_groups ANTI JOIN entity_codes ON lead_entity = entity_code
    UNION ALL
    SELECT 'journal_entries', 'set_if_posted', 'posted_at', count(*) - count(posted_at)
    FROM journal_entries WHERE status = 'posted'
    UNION ALL
    SELECT 'journal_entries', 'has_lines', NULL, count(*)
    FROM journal_entries ANTI JOIN ledger USING (journal_id)
    UNION ALL
    SELECT 'ledger', 'positive', 'amount', count(*) FROM ledger WHERE amount <= 0
    UNION ALL
    SELECT 'ledger', 'known_customer', 'account_number', count(DISTINCT account_number)
    FROM ledger
    ANTI JOIN salesforce_customers USING (account_number)
    ANTI JOIN business_central_global_customers USING (account_number)
    UNION ALL
    SELECT 'mart', 'unique_grain', NULL, count(*)
    FROM (SELECT 1 FROM pnl_monthly
          GROUP BY entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id,
                   salesforce_customer_id, pnl_month
          HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM counts
