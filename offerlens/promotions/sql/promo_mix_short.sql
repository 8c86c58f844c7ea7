WITH shares AS (
    SELECT platform,
           CASE WHEN regexp_matches(words, 'env[íi]o gratis') THEN 'Envío gratis'
                WHEN contains(words, '%') AND regexp_matches(words, 'descuento|off')
                    THEN '% de descuento'
                WHEN regexp_matches(words, 'prime|one|suscripci') THEN 'Suscripción/membresía'
                WHEN regexp_matches(words, 'cup[óo]n|código') THEN 'Cupón / código'
                WHEN contains(words, '$') AND contains(words, 'descuento') THEN 'Descuento fijo ($)'
                ELSE 'Otra promoción'
           END AS promo_class,
           count(*) AS n_promos,
           round(1000 * count(*) / n_sessions) AS tenths
    FROM {{promo_entries}}
    JOIN (SELECT platform, count(*) AS n_sessions FROM {{valid_records}} GROUP BY platform)
        USING (platform)
    GROUP BY platform, promo_class, n_sessions
)
SELECT platform, promo_class, n_promos, tenths / 10 AS pct,
       (dense_rank() OVER (ORDER BY class_tenths, promo_class))::INT AS class_rank,
       max(tenths / 10) OVER () * 1.25 AS axis_max
FROM (SELECT *, sum(tenths) OVER (PARTITION BY promo_class) AS class_tenths FROM shares)
