WITH stores AS (
    SELECT run_id, restaurant,
           (row_number() OVER (PARTITION BY run_id ORDER BY min(pos)))::INT AS visit_order,
           list(product_id ORDER BY pos) AS product_ids
    FROM (SELECT run_id, unnest(list_distinct(product_ids)) AS product_id FROM runs)
    JOIN products USING (product_id)
    GROUP BY run_id, restaurant
)
SELECT run_id, platform, address_id, restaurant, visit_order, stores.product_ids
FROM {{planned_visits}} JOIN stores USING (run_id)
