WITH offers AS (
    SELECT product_id, platform,
           count(*) OVER contest AS n_offers,
           final_price_total - min(final_price_total) OVER contest AS excess,
           count(*) OVER (PARTITION BY run_id, address_id, product_id, final_price_total) AS n_level
    FROM {{distinct_valid_records}}
    WHERE final_price_total IS NOT NULL
    WINDOW contest AS (PARTITION BY run_id, address_id, product_id)
)
SELECT product_id, platform, count(*) AS n_contests,
       count(*) FILTER (excess = 0 AND n_level = 1) AS n_sole_wins,
       count(*) FILTER (excess = 0 AND n_level > 1) AS n_shared_wins,
       avg(excess) AS avg_excess
FROM offers
WHERE n_offers >= 2
GROUP BY product_id, platform
