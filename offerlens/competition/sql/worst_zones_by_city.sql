WITH means AS (
    SELECT city, zone, platform,
           (round(avg((final_price_total * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(18, 2) AS total
    FROM {{distinct_valid_records}}
    WHERE product_id = 'torre_doble' AND final_price_total IS NOT NULL
    GROUP BY city, zone, platform
), gaps AS (
    SELECT city, zone, o.total AS own_total, r.platform AS best_rival, r.total AS rival_total,
           (o.total - r.total)::DECIMAL(18, 2) AS gap
    FROM means o JOIN means r USING (city, zone)
    WHERE o.platform = 'own' AND r.platform <> 'own'
    QUALIFY row_number() OVER (PARTITION BY city, zone ORDER BY r.total, r.platform) = 1
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY gap DESC, zone))::INT AS zone_rank,
       zone, own_total, best_rival, rival_total, gap
FROM gaps
WHERE gap > 0
QUALIFY zone_rank <= 3
