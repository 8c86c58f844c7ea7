SELECT capture_id, product_id, min(pos) AS line_pos, arg_min_null(price, pos) AS price_product
FROM captures
JOIN (SELECT restaurant, product_id FROM products) USING (restaurant)
LEFT JOIN {{product_mentions}} USING (capture_id, product_id)
GROUP BY capture_id, product_id
