WITH parts AS (
    SELECT platform, zone_type,
           CASE WHEN hour(observed_at) IN (12, 13) THEN 'lunch'
                WHEN hour(observed_at) IN (19, 20) THEN 'dinner'
                ELSE 'off_peak'
           END AS daypart,
           count(*) AS n_records, avg(delivery_fee) AS avg_fee, avg(eta_mid) AS avg_eta
    FROM {{distinct_valid_records}}
    WHERE zone_type IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, p.avg_fee / nullif(o.avg_fee, 0) AS fee_surge, p.avg_eta - o.avg_eta AS eta_delay
FROM parts p
LEFT JOIN parts o
    ON o.platform = p.platform AND o.zone_type = p.zone_type AND o.daypart = 'off_peak'
