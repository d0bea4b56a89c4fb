SELECT gl_account_id, l.* EXCLUDE (gl_account_id), account_type, reporting_group, is_pl_account
FROM stage_ledger l LEFT JOIN accounts ON account_code = gl_account_id
