WITH valid AS {{valid_records}},
figures AS (
    SELECT 'fee_gap' AS finding, platform, avg(delivery_fee) AS figure
    FROM valid WHERE zone_type = 'popular' GROUP BY platform
    UNION ALL
    SELECT 'eta_gap', platform, avg(eta_mid)
    FROM valid WHERE city = 'Valdoria' AND zone_type = 'high_income' GROUP BY platform
    UNION ALL
    SELECT 'price_gap', platform, avg(price_product)
    FROM valid WHERE product_category = 'fast_food' GROUP BY platform
    UNION ALL
    SELECT 'free_delivery', platform, avg(free) FROM valid WHERE city = 'Miraluna' GROUP BY platform
    UNION ALL
    SELECT 'promo_intensity', platform, avg(n_discounts) FROM valid GROUP BY platform
), sides AS (
    SELECT f.*, coalesce(o.figure, 0) AS own_value, coalesce(r.figure, 0) AS rival_value
    FROM (VALUES (1, 'fee_gap', 'rival_b'), (2, 'eta_gap', 'rival_a'), (3, 'price_gap', 'rival_b'),
                 (4, 'free_delivery', 'rival_b'), (5, 'promo_intensity', 'rival_a')
         ) f(finding_rank, finding, rival)
    LEFT JOIN figures o ON o.finding = f.finding AND o.platform = 'own'
    LEFT JOIN figures r ON r.finding = f.finding AND r.platform = f.rival
), gaps AS (
    SELECT *,
           CASE finding
               WHEN 'fee_gap' THEN if(own_value > 0, (own_value - rival_value) / own_value * 100, 0)
               WHEN 'price_gap'
                   THEN if(rival_value > 0, (own_value - rival_value) / rival_value * 100, 0)
               ELSE own_value - rival_value
           END AS gap
    FROM sides
)
SELECT *,
       printf(['Own fee $%.2f against %s $%.2f: a gap of %.1f%%',
               'Own ETA %.1f min against %s %.1f min: a gap of %.1f min',
               'Own price $%.2f against %s $%.2f: a gap of %.1f%%',
               'Own free delivery %.1f%% against %s %.1f%%: a gap of %.1f points',
               'Own promotions per session %.2f against %s %.2f: a gap of %.2f'][finding_rank],
              round(own_value, [2, 1, 2, 1, 2][finding_rank]),
              rival,
              round(rival_value, [2, 1, 2, 1, 2][finding_rank]),
              round(gap, [1, 1, 1, 1, 2][finding_rank])) AS data_point
FROM gaps
