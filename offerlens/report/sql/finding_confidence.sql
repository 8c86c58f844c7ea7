WITH findings(finding, rival) AS (
    VALUES ('fee_gap', 'rival_b'), ('eta_gap', 'rival_a'), ('price_gap', 'rival_b'),
           ('free_delivery', 'rival_b'), ('promo_intensity', 'rival_a')
), figures AS (
    SELECT address_id, platform,
           unnest(['fee_gap', 'eta_gap', 'price_gap', 'free_delivery', 'promo_intensity'])
               AS finding,
           unnest([avg(delivery_fee) FILTER (zone_type = 'popular'),
                   avg(eta_mid) FILTER (city = 'Valdoria' AND zone_type = 'high_income'),
                   avg(price_product) FILTER (product_category = 'fast_food'),
                   avg(free) FILTER (city = 'Miraluna'),
                   avg(n_discounts)]) AS figure
    FROM {{valid_records}}
    GROUP BY address_id, platform
), differences AS (
    SELECT finding, r.platform AS rival, o.figure - r.figure AS difference
    FROM figures o JOIN figures r USING (address_id, finding)
    WHERE o.platform = 'own'
)
SELECT finding, rival, count(difference) AS n_addresses, avg(difference) AS mean_difference,
       1.96 * stddev_samp(difference) / sqrt(n_addresses) AS margin,
       abs(mean_difference) > margin AS is_significant
FROM findings LEFT JOIN differences USING (finding, rival)
GROUP BY finding, rival
