WITH fees AS (
    SELECT address_id, observed_at::DATE AS funnel_date, avg(delivery_fee) AS fee
    FROM {{distinct_valid_records}}
    WHERE platform = 'own' AND delivery_fee >= 0
    GROUP BY ALL
), per_address AS (
    SELECT city, sum(n_sessions) FILTER (fee > 0) AS sessions, sum(n_orders) FILTER (fee > 0) AS orders,
           sum(n_orders * fee) AS forgone,
           sum(n_orders) FILTER (fee = 0) / sum(n_sessions) FILTER (fee = 0) AS free_rate
    FROM funnel_days JOIN fees USING (address_id, funnel_date) JOIN addresses USING (address_id)
    WHERE n_sessions > 0 AND n_orders BETWEEN 0 AND n_sessions AND city IS NOT NULL
    GROUP BY address_id, city
    HAVING bool_or(fee = 0) AND bool_or(fee > 0)
)
SELECT city, count(*) AS n_addresses, sum(sessions)::BIGINT AS paid_sessions,
       sum(orders)::BIGINT AS paid_orders, sum(forgone) AS fees_forgone,
       sum(sessions * free_rate) AS expected_orders,
       if(expected_orders - paid_orders > 0.000001,
          fees_forgone / (expected_orders - paid_orders), NULL) AS cost_per_extra_order
FROM per_address
GROUP BY city
