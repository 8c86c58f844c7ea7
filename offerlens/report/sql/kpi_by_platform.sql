-- Means are rounded as a quotient of whole numbers, on which a double hits ties exactly.
WITH valid AS (
    SELECT platform,
           round(avg((price_product * 100)::BIGINT) FILTER (product_id = 'torre_doble')) / 100
               AS focus_price,
           round(avg((price_product * 100)::BIGINT)) / 100 AS avg_price,
           round(avg((delivery_fee * 100)::BIGINT)) / 100 AS avg_fee,
           round(avg(eta_mid * 10)) / 10 AS avg_eta,
           round(avg(free * 10)) / 10 AS free_pct
    FROM {{valid_records}}
    GROUP BY platform
), availability AS (
    SELECT platform, round(avg(restaurant_available::INT * 1000)) / 10 AS availability_pct
    FROM observations
    GROUP BY platform
)
SELECT platform, focus_price, avg_price, avg_fee, avg_eta, free_pct, availability_pct
FROM availability LEFT JOIN valid USING (platform)
