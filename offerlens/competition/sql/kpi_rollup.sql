WITH valid AS {{valid_records}},
levels AS (
    SELECT 'platform' AS geo_level, * REPLACE (NULL::VARCHAR AS city, NULL::VARCHAR AS zone)
    FROM valid
    UNION ALL
    SELECT 'city', * REPLACE (NULL AS zone) FROM valid WHERE city IS NOT NULL
    UNION ALL
    SELECT 'zone', * FROM valid WHERE city IS NOT NULL AND zone IS NOT NULL
)
SELECT geo_level, platform, city, zone, count(*) AS n_records,
       count(DISTINCT address_id) AS n_addresses, avg(final_price_total) AS avg_total,
       avg(delivery_fee) AS avg_fee, avg(eta_mid) AS avg_eta, avg(free) AS free_pct
FROM levels
GROUP BY geo_level, platform, city, zone
