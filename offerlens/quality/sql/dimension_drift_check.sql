WITH details AS (
    SELECT observed_at,
           unnest(['city', 'zone', 'zone_type', 'full_address',
                   'product_name', 'product_category', 'restaurant']) AS field_name,
           unnest([address_id, address_id, address_id, address_id,
                   product_id, product_id, product_id]) AS entity_id,
           unnest([o.city, o.zone, o.zone_type, o.full_address,
                   o.product_name, o.product_category, o.restaurant]) AS recorded_value,
           unnest([a.city, a.zone, a.zone_type, a.full_address,
                   p.product_name, p.category, p.restaurant]) AS current_value
    FROM (SELECT DISTINCT * FROM observations) o
    LEFT JOIN addresses a USING (address_id)
    LEFT JOIN products p USING (product_id)
)
SELECT field_name, entity_id, recorded_value, current_value, count(*) AS n_rows,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM details
WHERE recorded_value IS DISTINCT FROM current_value
GROUP BY ALL
