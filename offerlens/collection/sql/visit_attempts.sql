-- Each distinct visit with each product of its run, its store's capture, and what went wrong.
WITH asked AS (
    SELECT v.*, unnest(list_distinct(product_ids)) AS product_id
    FROM (SELECT DISTINCT * FROM visits) v JOIN runs USING (run_id)
), stores AS (
    SELECT * FROM captures
    WHERE len(card_texts) > 0
    QUALIFY row_number()
        OVER (PARTITION BY visit_id, restaurant ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT asked.*, product_name, category, restaurant, capture_id, captured_at, screenshot_path,
       CASE WHEN failure IS NOT NULL THEN 'address'
            WHEN NOT site_loaded THEN 'site'
            WHEN capture_id IS NULL THEN 'restaurant'
       END AS error_level,
       CASE error_level
           WHEN 'address' THEN failure
           WHEN 'site' THEN 'No se pudo cargar ' || platform
           WHEN 'restaurant' THEN 'Restaurante ' || restaurant || ' no encontrado'
       END AS error_message
FROM asked JOIN products USING (product_id) LEFT JOIN stores USING (visit_id, restaurant)
