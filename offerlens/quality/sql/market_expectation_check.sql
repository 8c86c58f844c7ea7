WITH focus AS (
    SELECT *,
           if(city = 'Miraluna', if(restaurant_available AND delivery_fee = 0, 1, 0), NULL) AS free,
           if(restaurant_available AND zone_type IN ('suburban', 'popular_suburban'),
              delivery_fee, NULL) AS suburban_fee
    FROM observations
    WHERE product_id = 'torre_doble'
), figures AS (
    SELECT avg(free) FILTER (platform = 'rival_b') AS rival_rate,
           avg(free) FILTER (platform = 'own') AS own_rate,
           avg(suburban_fee) FILTER (platform = 'rival_b') AS rival_fee,
           avg(suburban_fee) FILTER (platform = 'own') AS own_fee
    FROM focus
)
SELECT 'rival_free_rate' AS check_name, rival_rate AS measured, 0.4::DOUBLE AS threshold,
       rival_rate > 0.4 AS passed
FROM figures
UNION ALL
SELECT 'own_free_rate', own_rate, 0.3, own_rate < 0.3 FROM figures
UNION ALL
SELECT 'suburban_fee_order', rival_fee, own_fee, rival_fee < own_fee FROM figures
