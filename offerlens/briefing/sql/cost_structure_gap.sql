WITH costs AS (
    SELECT platform,
           round(avg((price_product * 100)::BIGINT)) / 100 AS avg_price,
           round(avg((delivery_fee * 100)::BIGINT)) / 100 AS avg_fee,
           round(avg((service_fee * 100)::BIGINT)) / 100 AS avg_service_fee,
           round(avg((final_price_total * 100)::BIGINT)) / 100 AS avg_total
    FROM {{valid_records}}
    WHERE product_id = 'torre_doble'
    GROUP BY platform
)
SELECT *,
       round((SELECT avg_total FROM costs WHERE platform = 'own') - avg_total, 2) AS own_total_gap
FROM costs
