WITH offers AS {{distinct_valid_records}}
SELECT run_id, address_id, product_id, r.platform AS rival, o.observed_at AS own_at,
       r.observed_at AS rival_at, o.final_price_total AS own_total,
       r.final_price_total AS rival_total, (own_total - rival_total)::DECIMAL(18, 2) AS undercut
FROM offers o JOIN offers r USING (run_id, address_id, product_id)
WHERE o.platform = 'own' AND r.platform <> 'own' AND rival_total < own_total
  AND rival_at BETWEEN own_at - INTERVAL 2 HOURS AND own_at + INTERVAL 2 HOURS
