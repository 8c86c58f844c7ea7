WITH offers AS (SELECT * FROM {{distinct_valid_records}} WHERE final_price_total IS NOT NULL),
own AS (
    SELECT *, unnest(['rival_a', 'rival_b']) AS rival FROM offers WHERE platform = 'own'
), rivals AS (
    SELECT platform AS rival, address_id, product_id, observed_at,
           arg_max(final_price_total, run_id) AS total
    FROM offers
    GROUP BY ALL
)
SELECT o.run_id, o.address_id, o.product_id, o.rival, o.observed_at,
       o.final_price_total AS own_total,
       if(r.observed_at >= o.observed_at - INTERVAL 336 HOURS, r.observed_at, NULL)
           AS rival_observed_at,
       if(rival_observed_at IS NOT NULL, r.total, NULL) AS rival_total,
       (own_total - rival_total)::DECIMAL(18, 2) AS gap
FROM own o ASOF LEFT JOIN rivals r USING (rival, address_id, product_id, observed_at)
