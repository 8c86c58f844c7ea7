-- Collected records are all marked available.
SELECT run_id, platform, count(*) AS n_records,
       count(*) FILTER (scrape_status = 'success') AS n_success,
       count(*) FILTER (scrape_status = 'error') AS n_error,
       round(avg((price_product::DECIMAL(24, 2) * 100)::BIGINT)
             FILTER (product_id = 'torre_doble')) / 100 AS focus_price,
       round(avg((price_product::DECIMAL(24, 2) * 100)::BIGINT)) / 100 AS avg_price,
       round(avg((delivery_fee::DECIMAL(24, 2) * 100)::BIGINT)) / 100 AS avg_fee,
       round(avg((estimated_delivery_min::BIGINT + estimated_delivery_max) * 5)) / 10 AS avg_eta,
       round(avg(if(delivery_fee = 0, 1000, 0))) / 10 AS free_pct,
       100::DOUBLE AS availability_pct
FROM {{collect_observations}}
GROUP BY run_id, platform
