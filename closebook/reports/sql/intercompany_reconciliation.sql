-- Both sides of each intercompany invoice, and why they disagree.
WITH latest_tags AS (
    SELECT * FROM intercompany_tags
    QUALIFY row_number() OVER (PARTITION BY ledger_id ORDER BY tag_id DESC) = 1
), traded AS (
    SELECT a.account_type = 'Revenue' AS sells, p.entity_code, t.counterparty_entity,
           t.invoice_number, p.ledger_month, p.amount * r.mean_rate AS eur
    FROM posted_rows p
    JOIN accounts a ON a.account_code = p.account_code
    JOIN latest_tags t ON t.ledger_id = p.id AND t.counterparty_entity != p.entity_code
    LEFT JOIN mean_rates r ON r.currency = p.currency AND r.month_date = p.ledger_month
    WHERE a.is_pl_account AND a.account_type IN ('Revenue', 'Expense')
)
SELECT if(sells, entity_code, counterparty_entity) AS seller_entity_id,
       if(sells, counterparty_entity, entity_code) AS buyer_entity_id,
       invoice_number, count(*) AS ledger_rows,
       coalesce(fsum(eur) FILTER (sells), 0) AS revenue_eur,
       coalesce(fsum(eur) FILTER (NOT sells), 0) AS expense_eur,
       CASE WHEN invoice_number IS NULL THEN 'no_invoice'
            WHEN bool_and(sells) THEN 'seller_only'
            WHEN bool_and(NOT sells) THEN 'buyer_only'
            WHEN bool_or(eur IS NULL) THEN 'unconverted'
            WHEN round(100 * abs(revenue_eur - expense_eur)
                       - greatest(abs(revenue_eur), abs(expense_eur)), 6) > 0 THEN 'amount_differs'
            WHEN count(DISTINCT ledger_month) > 1 THEN 'timing'
            ELSE 'matched' END AS match_status
FROM traded
GROUP BY 1, 2, 3
