SELECT floor(gap / 10)::BIGINT * 10 AS band_start,
       count(DISTINCT (address_id, funnel_date)) AS n_address_days,
       sum(t.n_sessions)::BIGINT AS n_sessions, sum(t.n_orders)::BIGINT AS n_orders,
       100 * sum(t.n_orders) / sum(t.n_sessions) AS conversion_pct
FROM {{traffic_with_fee_gap}} t
GROUP BY band_start
