-- Each sound funnel row with the own mean fee minus the rivals' at its address and day.
WITH sums AS (
    SELECT address_id, observed_at::DATE AS funnel_date,
           sum((delivery_fee * 100)::BIGINT) FILTER (platform = 'own') AS own_cents,
           count(delivery_fee) FILTER (platform = 'own') AS n_own,
           sum((delivery_fee * 100)::BIGINT) FILTER (platform <> 'own') AS rival_cents,
           count(delivery_fee) FILTER (platform <> 'own') AS n_rival
    FROM {{distinct_valid_records}}
    GROUP BY ALL
)
SELECT f.*, (own_cents * n_rival - rival_cents * n_own) / (100 * n_own * n_rival) AS gap
FROM funnel_days f JOIN sums USING (address_id, funnel_date)
WHERE n_own > 0 AND n_rival > 0 AND n_sessions > 0 AND n_orders BETWEEN 0 AND n_sessions
