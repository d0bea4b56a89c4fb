-- The posted lines on profit-and-loss accounts.
SELECT * FROM looked_up_lines WHERE status = 'posted' AND is_pl_account
