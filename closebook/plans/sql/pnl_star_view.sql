-- The mart with the attributes of its six dimensions.
SELECT m.*, e.description AS entity_description, t.region, t.country_group, u.unit_type,
       g.group_type, x.category AS ix_code_category, c.name AS customer_name, c.billing_country
FROM pnl_monthly m
LEFT JOIN entity_codes e ON e.entity_code = m.entity_id
LEFT JOIN territories t ON t.territory = m.territory_id
LEFT JOIN business_units u ON u.business_unit = m.business_unit_id
LEFT JOIN consolidation_groups g ON g.consolidation_group = m.consolidation_group_id
LEFT JOIN ix_codes x ON x.ix_code = m.ix_code_id
LEFT JOIN salesforce_customers c ON c.id = m.salesforce_customer_id
