SELECT * REPLACE (
    nullif(platform, '') AS platform,
    nullif(scrape_status, '') AS scrape_status,
    nullif(error_message, '') AS error_message,
    nullif(address_id, '') AS address_id,
    nullif(city, '') AS city,
    nullif(zone, '') AS zone,
    nullif(zone_type, '') AS zone_type,
    nullif(full_address, '') AS full_address,
    nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name,
    nullif(product_category, '') AS product_category,
    nullif(restaurant, '') AS restaurant,
    nullif(screenshot_path, '') AS screenshot_path
)
FROM observations
