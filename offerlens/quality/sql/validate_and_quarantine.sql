WITH checked AS (
    SELECT *,
           [if(product_id = 'torre_doble' AND price_product NOT BETWEEN 70 AND 180,
               'price_range', NULL),
            if(delivery_fee NOT BETWEEN 0 AND 80, 'fee_range', NULL),
            if(estimated_delivery_min NOT BETWEEN 10 AND 70, 'eta_range', NULL),
            if(estimated_delivery_min > estimated_delivery_max, 'eta_order', NULL),
            if(final_price_total < price_product, 'total_covers_price', NULL)] AS verdicts
    FROM {{valid_records}}
)
SELECT run_id, platform, address_id, product_id, observed_at,
       [v FOR v IN verdicts IF v IS NOT NULL] AS failed_rules
FROM checked
WHERE list_count(verdicts) > 0
