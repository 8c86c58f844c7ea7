SELECT platform, p.restaurant, count(*) AS n_prices, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (price_product > reference_price_mxn) AS n_marked_up,
       avg((price_product::DOUBLE / reference_price_mxn - 1) * 100) AS avg_markup_pct,
       median((price_product::DOUBLE / reference_price_mxn - 1) * 100) AS median_markup_pct
FROM {{distinct_valid_records}} JOIN products p USING (product_id)
WHERE price_product > 0 AND reference_price_mxn > 0
GROUP BY platform, p.restaurant
