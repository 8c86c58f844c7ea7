SELECT platform, count(*) AS n_prices, min(price_product) AS min_price,
       quantile_cont(price_product::DOUBLE, 0.25) AS q1_price,
       quantile_cont(price_product::DOUBLE, 0.5) AS median_price,
       quantile_cont(price_product::DOUBLE, 0.75) AS q3_price,
       max(price_product) AS max_price, avg(price_product) AS avg_price,
       stddev_pop(price_product) AS sd_price
FROM {{valid_records}} JOIN platforms USING (platform)
WHERE product_id = 'torre_doble' AND price_product IS NOT NULL
GROUP BY platform
