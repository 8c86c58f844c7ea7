SELECT run_id, platform, count(*) AS n_records,
       count(*) FILTER (scrape_status = 'success') AS n_success,
       count(*) FILTER (scrape_status = 'error') AS n_error,
       count(*) FILTER (restaurant_available) AS n_valid,
       avg(price_product) FILTER (restaurant_available AND product_id = 'torre_doble')
           AS focus_price,
       avg(delivery_fee) FILTER (restaurant_available) AS avg_fee
FROM observations
GROUP BY run_id, platform
