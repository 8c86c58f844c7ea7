SELECT platform, platform_label,
       round(avg((price_product * 100)::BIGINT)) / 100 AS avg_price,
       round(avg((delivery_fee * 100)::BIGINT)) / 100 AS avg_fee,
       round(avg((service_fee * 100)::BIGINT)) / 100 AS avg_service_fee,
       round(avg_price + avg_fee + avg_service_fee, 2) AS stacked_total
FROM {{focus_or_all_records}} LEFT JOIN platforms USING (platform)
GROUP BY platform, platform_label
