SELECT visit_id, product_id, run_id, platform, address_id, error_level, error_message
FROM {{visit_attempts}}
WHERE error_level IS NOT NULL
