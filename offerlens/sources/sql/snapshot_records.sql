-- The typed records of every readable JSON file.
SELECT file_id, is_chosen, folder, file_name, record_pos::INT AS record_pos,
       r ->> 'platform' AS platform,
       try_cast(r ->> 'timestamp' AS TIMESTAMP) AS observed_at,
       r ->> 'scrape_status' AS scrape_status,
       r ->> 'error_message' AS error_message,
       r ->> 'address_id' AS address_id,
       r ->> 'city' AS city,
       r ->> 'zone' AS zone,
       r ->> 'zone_type' AS zone_type,
       r ->> 'full_address' AS full_address,
       r ->> 'product_id' AS product_id,
       r ->> 'product_name' AS product_name,
       r ->> 'product_category' AS product_category,
       r ->> 'restaurant' AS restaurant,
       try_cast(r ->> 'price_product' AS DECIMAL(18, 2)) AS price_product,
       try_cast(r ->> 'delivery_fee' AS DECIMAL(18, 2)) AS delivery_fee,
       try_cast(r ->> 'service_fee' AS DECIMAL(18, 2)) AS service_fee,
       try_cast(r ->> 'estimated_delivery_min' AS INT) AS estimated_delivery_min,
       try_cast(r ->> 'estimated_delivery_max' AS INT) AS estimated_delivery_max,
       try_cast(json_extract(r, 'discounts_active') AS VARCHAR[]) AS discounts_active,
       try_cast(r ->> 'restaurant_available' AS BOOLEAN) AS restaurant_available,
       try_cast(r ->> 'final_price_total' AS DECIMAL(18, 2)) AS final_price_total,
       r ->> 'screenshot_path' AS screenshot_path
FROM (SELECT *, unnest(objects) AS r, generate_subscripts(objects, 1) AS record_pos
      FROM {{snapshot_contents}})
