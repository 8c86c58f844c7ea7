WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 8 HOURS, observed_at) - to_hours(unnest([0, 8, 16]))
                  AS window_start
    FROM {{valid_records}}
    WHERE city IS NOT NULL
)
SELECT window_start, platform, city, count(*) AS n_records, avg(delivery_fee) AS avg_fee,
       avg(final_price_total) AS avg_total, avg(eta_mid) AS avg_eta, avg(free) AS free_pct
FROM windowed
GROUP BY window_start, platform, city
