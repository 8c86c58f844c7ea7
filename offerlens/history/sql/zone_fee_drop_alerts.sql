WITH days AS (
    SELECT platform, city, zone, observed_at::DATE AS obs_date, count(*) AS n_fees,
           sum((delivery_fee * 100)::BIGINT) AS cents
    FROM {{distinct_valid_records}}
    WHERE platform <> 'own' AND delivery_fee IS NOT NULL
    GROUP BY ALL
)
SELECT platform, city, zone, d.obs_date, d.n_fees, d.cents / d.n_fees / 100 AS avg_fee,
       sum(b.cents) / sum(b.n_fees) / 100 AS baseline_fee,
       (1 - avg_fee / baseline_fee) * 100 AS drop_pct
FROM days d JOIN days b USING (platform, city, zone)
WHERE d.obs_date - b.obs_date BETWEEN 1 AND 14
GROUP BY platform, city, zone, d.obs_date, d.n_fees, d.cents
HAVING sum(b.cents) > 0 AND 5 * d.cents * sum(b.n_fees) <= 4 * sum(b.cents) * d.n_fees
