WITH fees AS (SELECT * FROM {{distinct_valid_records}} WHERE delivery_fee IS NOT NULL),
pairs AS (
    SELECT o.city, o.zone, greatest(o.delivery_fee - r.delivery_fee, 0) AS subsidy
    FROM fees o JOIN fees r USING (run_id, address_id, product_id)
    WHERE o.platform = 'own' AND r.platform = 'rival_b' AND o.zone_type = 'popular'
      AND o.city IS NOT NULL AND o.zone IS NOT NULL AND hour(o.observed_at) IN (12, 13, 19, 20)
)
SELECT city, zone, count(*) AS n_pairs, count(*) FILTER (subsidy > 0) AS n_dearer,
       avg(subsidy) AS avg_subsidy, max(subsidy)::DECIMAL(18, 2) AS max_subsidy
FROM pairs
GROUP BY city, zone
