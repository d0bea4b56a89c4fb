SELECT l.*, r.rate_to_eur, l.amount_original_currency * r.rate_to_eur AS amount_eur
FROM stage_ledger l
LEFT JOIN dated_rates r
  ON r.currency = l.transaction_currency AND r.month_date = date_trunc('month', l.ledger_date)::DATE
