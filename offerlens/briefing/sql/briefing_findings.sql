WITH valid AS {{valid_records}},
figures AS (
    SELECT 'fee_gap' AS finding, platform, round(avg((delivery_fee * 100)::BIGINT)) / 100 AS figure
    FROM valid WHERE zone_type = 'popular' GROUP BY platform
    UNION ALL
    SELECT 'eta_gap', platform, round(avg(eta_mid * 10)) / 10
    FROM valid WHERE city = 'Valdoria' AND zone_type = 'high_income' GROUP BY platform
    UNION ALL
    SELECT 'free_delivery', platform, round(avg(free * 10)) / 10
    FROM valid WHERE city = 'Miraluna' GROUP BY platform
    UNION ALL
    SELECT 'promo_intensity', platform, round(avg(n_discounts * 10)) / 10
    FROM valid GROUP BY platform
), sides AS (
    SELECT f.*, coalesce(o.figure, 0) AS own
    FROM figures f LEFT JOIN figures o ON o.finding = f.finding AND o.platform = 'own'
)
SELECT finding, platform, figure,
       if(finding = 'fee_gap', (own - figure) / nullif(own, 0) * 100, own - figure) AS own_gap
FROM sides
