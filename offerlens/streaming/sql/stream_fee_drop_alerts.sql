WITH sightings AS (
    SELECT run_id, platform, address_id, product_id, observed_at, delivery_fee,
           lag(observed_at) OVER offer AS previous_at, lag(delivery_fee) OVER offer AS previous_fee
    FROM {{distinct_valid_records}}
    WHERE platform <> 'own' AND delivery_fee IS NOT NULL
      AND loaded_at <= observed_at + INTERVAL 24 HOURS
    WINDOW offer AS (PARTITION BY platform, address_id, product_id ORDER BY observed_at, run_id)
)
SELECT *, (previous_fee - delivery_fee)::DECIMAL(18, 2) AS fee_drop
FROM sightings
WHERE delivery_fee < previous_fee
