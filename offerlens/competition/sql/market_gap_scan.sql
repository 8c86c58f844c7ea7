WITH figures AS (
    SELECT city, zone_type, platform, count(*) AS n, avg(delivery_fee) AS fee,
           avg(price_product) AS price, avg(eta_mid) AS eta, avg(free) AS free_pct,
           avg(n_discounts) AS promos
    FROM {{valid_records}}
    GROUP BY city, zone_type, platform
)
SELECT city, zone_type, r.platform AS rival, o.n AS n_own, r.n AS n_rival,
       if(o.fee > 0, (o.fee - r.fee) / o.fee * 100, NULL) AS fee_gap_pct,
       if(r.price > 0, (o.price - r.price) / r.price * 100, NULL) AS price_gap_pct,
       o.eta - r.eta AS eta_gap, o.free_pct - r.free_pct AS free_gap,
       o.promos - r.promos AS promo_gap
FROM figures o JOIN figures r USING (city, zone_type)
WHERE o.platform = 'own' AND r.platform <> 'own'
