SELECT platform, promo_text,
       CASE WHEN regexp_matches(words, 'env[íi]o gratis|shipping') THEN 'Envío gratis'
            WHEN contains(words, '%') AND regexp_matches(words, 'descuento|off')
                THEN '% de descuento'
            WHEN regexp_matches(words, 'prime|one|suscripci|membresia')
                THEN 'Suscripción / membresía'
            WHEN regexp_matches(words, 'cup[óo]n|c[óo]digo') THEN 'Cupón / código'
            WHEN contains(words, '$') AND contains(words, 'descuento') THEN 'Descuento fijo ($)'
            WHEN regexp_matches(words, '2x1|gratis') THEN 'Oferta 2x1 / regalo'
            ELSE 'Otra promoción'
       END AS promo_class,
       count(*) AS n_promos
FROM {{promo_entries}}
GROUP BY ALL
