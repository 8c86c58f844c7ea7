SELECT run_id, platform, address_id, product_id, platform_label,
       coalesce(platform_label, platform) AS platform_display,
       zone_label, eta_mid, free = 100 AS is_free, n_discounts::INT AS n_discounts
FROM {{valid_records}} LEFT JOIN platforms USING (platform) LEFT JOIN zone_types USING (zone_type)
