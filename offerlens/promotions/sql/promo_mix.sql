WITH shares AS (
    SELECT platform, promo_class, sum(c.n_promos)::BIGINT AS n_promos,
           round(1000 * sum(c.n_promos) / n_sessions) AS tenths
    FROM {{classify_promos}} c
    JOIN (SELECT platform, count(*) AS n_sessions FROM {{valid_records}} GROUP BY platform)
        USING (platform)
    GROUP BY platform, promo_class, n_sessions
)
SELECT platform, promo_class, n_promos, tenths / 10 AS pct,
       (dense_rank() OVER (ORDER BY class_tenths, promo_class))::INT AS class_rank,
       max(tenths / 10) OVER () * 1.2 AS axis_max
FROM (SELECT *, sum(tenths) OVER (PARTITION BY promo_class) AS class_tenths FROM shares)
