WITH priced AS (SELECT * FROM {{distinct_valid_records}} WHERE price_product > 0)
SELECT date_trunc('week', o.observed_at)::DATE AS week_start, o.product_category,
       r.platform AS rival, count(*) AS n_pairs,
       count(*) FILTER (o.price_product > r.price_product) AS n_dearer,
       100 * exp(avg(ln(o.price_product::DOUBLE / r.price_product))) AS price_index
FROM priced o JOIN priced r USING (run_id, address_id, product_id)
WHERE o.platform = 'own' AND r.platform <> 'own' AND o.product_category IS NOT NULL
GROUP BY ALL
