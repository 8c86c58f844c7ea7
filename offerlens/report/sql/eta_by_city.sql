SELECT platform_label, city,
       (dense_rank() OVER (ORDER BY c.ord NULLS LAST, city))::INT AS city_rank,
       round(avg(eta_mid * 10)) / 10 AS avg_eta,
       round(avg_eta)::BIGINT || ' min' AS eta_label
FROM {{valid_records}} JOIN platforms USING (platform) LEFT JOIN listed_cities c USING (city)
WHERE city IS NOT NULL
GROUP BY platform_label, city, c.ord
