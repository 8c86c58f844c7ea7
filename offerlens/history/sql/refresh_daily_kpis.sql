SELECT obs_date, platform, count(*) AS n_records,
       count(*) FILTER (restaurant_available) AS n_valid,
       avg(price_product) FILTER (restaurant_available) AS avg_price,
       avg(delivery_fee) FILTER (restaurant_available) AS avg_fee,
       max(max(loaded_at)) OVER (PARTITION BY obs_date) >= DATE '2025-04-14' AS refreshed
FROM (SELECT DISTINCT *, observed_at::DATE AS obs_date FROM observations)
GROUP BY obs_date, platform
