-- Net by entity, with a column for each main territory.
SELECT entity_id,
       fsum(revenue - expense) FILTER (territory_id = 'CZ') AS net_cz,
       fsum(revenue - expense) FILTER (territory_id = 'DE') AS net_de,
       fsum(revenue - expense) FILTER (territory_id = 'FR') AS net_fr,
       fsum(revenue - expense) FILTER (territory_id = 'GB') AS net_gb,
       fsum(revenue - expense) FILTER (territory_id = 'US') AS net_us,
       fsum(revenue - expense) FILTER (
           territory_id IS NULL OR territory_id NOT IN ('CZ', 'DE', 'FR', 'GB', 'US')
       ) AS net_other
FROM reported_lines
GROUP BY entity_id
