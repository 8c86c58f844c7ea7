WITH attempts AS (
    SELECT * REPLACE (if(error_level IS NULL, capture_id, NULL) AS capture_id)
    FROM {{visit_attempts}}
)
SELECT visit_id, run_id, platform,
       if(error_level IS NULL, captured_at, visited_at) AS observed_at,
       if(error_level IS NULL, 'success', 'error') AS scrape_status,
       error_message, address_id, city, zone, zone_type, full_address,
       product_id, product_name, category AS product_category, restaurant,
       price_product, delivery_fee,
       if(price_product <> 0 AND delivery_fee IS NOT NULL,
          round(price_product::DECIMAL(30, 2) * service_rate, 2), NULL)::DECIMAL(18, 2)
           AS service_fee,
       estimated_delivery_min, estimated_delivery_max,
       coalesce(tags.discounts_active, []) AS discounts_active,
       true AS restaurant_available,
       (price_product + delivery_fee + service_fee)::DECIMAL(18, 2) AS final_price_total,
       if(error_level IS NULL, attempts.screenshot_path, NULL) AS screenshot_path
FROM attempts
JOIN addresses USING (address_id)
LEFT JOIN platforms USING (platform)
LEFT JOIN (SELECT capture_id, delivery_fee FROM {{parse_delivery_fee}}) USING (capture_id)
LEFT JOIN {{parse_eta_range}} USING (capture_id)
LEFT JOIN {{clean_promo_tags}} tags USING (capture_id)
LEFT JOIN {{match_product_prices}} USING (capture_id, product_id)
