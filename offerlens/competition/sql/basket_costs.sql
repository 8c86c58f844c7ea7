WITH shared AS (
    SELECT *, count(DISTINCT platform) OVER (PARTITION BY run_id, address_id, restaurant) AS n_all
    FROM {{distinct_valid_records}} JOIN platforms USING (platform)
    WHERE price_product > 0 AND delivery_fee IS NOT NULL AND restaurant IS NOT NULL
    QUALIFY n_all >= 2
        AND n_all = count(*) OVER (PARTITION BY run_id, address_id, restaurant, product_id)
), baskets AS (
    SELECT run_id, address_id, restaurant, platform, count(*) AS n_products,
           sum(price_product)::DECIMAL(18, 2) AS subtotal, max(delivery_fee) AS delivery_fee,
           (sum(price_product) + max(delivery_fee)
               + round(sum(price_product) * service_rate, 2))::DECIMAL(18, 2) AS order_total
    FROM shared
    GROUP BY run_id, address_id, restaurant, platform, service_rate
)
SELECT *, (rank() OVER (PARTITION BY run_id, address_id, restaurant ORDER BY order_total))::INT
              AS cost_rank
FROM baskets
