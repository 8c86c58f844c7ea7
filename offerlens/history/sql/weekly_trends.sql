WITH weeks AS (
    SELECT platform, city, date_trunc('week', observed_at)::DATE AS week_start,
           count(*) AS n_records,
           avg(price_product) FILTER (product_id = 'torre_doble') AS focus_price,
           avg(delivery_fee) AS avg_fee
    FROM {{distinct_valid_records}}
    WHERE city IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       (w.focus_price - b.focus_price) / nullif(b.focus_price, 0) * 100 AS price_change_pct,
       (w.avg_fee - b.avg_fee) / nullif(b.avg_fee, 0) * 100 AS fee_change_pct
FROM weeks w
LEFT JOIN weeks b ON b.platform = w.platform AND b.city = w.city AND b.week_start = w.week_start - 7
