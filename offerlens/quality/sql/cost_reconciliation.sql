SELECT run_id, platform, address_id, product_id, service_fee,
       if(price_product <> 0 AND delivery_fee IS NOT NULL,
          round(price_product::DECIMAL(30, 2) * service_rate, 2), NULL)::DECIMAL(18, 2)
           AS expected_service_fee,
       final_price_total,
       (price_product + delivery_fee + expected_service_fee)::DECIMAL(18, 2) AS expected_total
FROM {{distinct_valid_records}} JOIN platforms USING (platform)
WHERE service_fee IS DISTINCT FROM expected_service_fee
   OR final_price_total IS DISTINCT FROM expected_total
