-- The part of the line-level fact that the mart is made of.
SELECT * FROM ledger_posted_eur WHERE is_pl_account
