-- A dimension row for each territory in the ledger.
SELECT DISTINCT l.territory, 'Territory ' || l.territory || ' description' AS description,
       coalesce(t.region, 'UNKNOWN') AS region,
       coalesce(t.country_group, 'UNKNOWN') AS country_group
FROM ledger l
LEFT JOIN territories t ON t.territory = l.territory
WHERE l.territory IS NOT NULL
