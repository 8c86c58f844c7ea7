-- The available observations with their derived figures; repeated rows stay.
SELECT *,
       (estimated_delivery_min::BIGINT + estimated_delivery_max) / 2 AS eta_mid,
       CASE WHEN delivery_fee = 0 THEN 100 ELSE 0 END AS free,
       len(discounts_active) AS n_discounts
FROM observations
WHERE restaurant_available
