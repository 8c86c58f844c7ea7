SELECT platform, platform_label,
       round(avg((price_product * 100)::BIGINT) FILTER (product_id = 'torre_doble')) / 100
           AS focus_price,
       round(avg((delivery_fee * 100)::BIGINT)) / 100 AS avg_fee,
       round(avg((service_fee * 100)::BIGINT)) / 100 AS avg_service_fee,
       round(avg(eta_mid)) AS avg_eta,
       round(avg(free)) AS free_pct,
       round(avg(n_discounts * 10)) / 10 AS promos_per_session
FROM platforms LEFT JOIN {{valid_records}} USING (platform)
GROUP BY platform, platform_label
