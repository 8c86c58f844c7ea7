SELECT platform_label, product_name,
       round(avg((price_product * 100)::BIGINT)) / 100 AS avg_price,
       '$' || round(avg_price)::BIGINT AS price_label
FROM {{valid_records}} JOIN platforms USING (platform)
WHERE product_name IS NOT NULL
GROUP BY platform_label, product_name
