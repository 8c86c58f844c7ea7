SELECT folder, platform, count(*) AS n_records,
       round(avg((price_product * 100)::BIGINT)
           FILTER (restaurant_available AND product_id = 'torre_doble')) / 100 AS focus_price,
       round(avg((price_product * 100)::BIGINT) FILTER (restaurant_available)) / 100 AS avg_price,
       round(avg((delivery_fee * 100)::BIGINT) FILTER (restaurant_available)) / 100 AS avg_fee,
       round(avg((estimated_delivery_min::BIGINT + estimated_delivery_max) * 5)
           FILTER (restaurant_available)) / 10 AS avg_eta,
       round(avg(if(delivery_fee = 0, 1000, 0)) FILTER (restaurant_available)) / 10 AS free_pct,
       round(avg(restaurant_available::INT * 1000)) / 10 AS availability_pct
FROM {{load_latest_snapshots}}
WHERE platform IS NOT NULL
GROUP BY folder, platform
