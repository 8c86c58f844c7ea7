WITH valid AS (SELECT * FROM {{valid_records}} LEFT JOIN platforms USING (platform))
SELECT 'fee_by_zone' AS chart, platform, zone_type AS member, platform_label,
       round(avg((delivery_fee * 100)::BIGINT)) / 100 AS figure
FROM valid WHERE zone_type IN ('high_income', 'mid_high', 'mid', 'popular') GROUP BY ALL
UNION ALL
SELECT 'eta_by_city', platform, city, platform_label, round(avg(eta_mid * 10)) / 10
FROM valid WHERE city IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'free_by_city', platform, city, platform_label, round(avg(free * 10)) / 10
FROM valid WHERE city IS NOT NULL GROUP BY ALL
