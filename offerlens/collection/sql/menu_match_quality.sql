SELECT product_id, count(*) AS n_pages, count(price_product) AS n_priced,
       count(*) FILTER (price_product > lowest) AS n_doubtful,
       avg(price_product - lowest) FILTER (price_product > lowest) AS avg_excess
FROM {{match_product_prices}}
LEFT JOIN (SELECT capture_id, product_id, min(price) AS lowest
           FROM {{product_mentions}} GROUP BY ALL) USING (capture_id, product_id)
GROUP BY product_id
