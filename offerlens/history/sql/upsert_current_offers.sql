SELECT platform, address_id, product_id, run_id, observed_at, restaurant_available, price_product,
       delivery_fee, service_fee, final_price_total, estimated_delivery_min,
       estimated_delivery_max, discounts_active
FROM observations
WHERE scrape_status <> 'error'
QUALIFY row_number()
    OVER (PARTITION BY platform, address_id, product_id ORDER BY observed_at DESC, run_id DESC) = 1
