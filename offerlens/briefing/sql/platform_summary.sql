SELECT platform, count(price_product) AS n_priced,
       round(avg((price_product * 100)::BIGINT) FILTER (product_id = 'torre_doble')) / 100
           AS focus_price,
       round(avg((delivery_fee * 100)::BIGINT)) / 100 AS avg_fee,
       round(avg((service_fee * 100)::BIGINT)) / 100 AS avg_service_fee,
       round(avg(eta_mid * 100)) / 100 AS avg_eta,
       round(avg(free * 100)) / 100 AS free_pct
FROM {{valid_records}}
GROUP BY platform
