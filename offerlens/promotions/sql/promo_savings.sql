WITH entries AS (
    SELECT *,
           replace(regexp_replace(strip_accents(lower(unnest(list_append(discounts_active, '')))),
                                  '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '$ ', '$') AS words
    FROM {{distinct_valid_records}}
    WHERE price_product > 0 AND delivery_fee >= 0 AND final_price_total IS NOT NULL
), terms AS (
    SELECT *,
           [try_cast(replace(regexp_extract(words, pattern, 1), ',', '') AS DECIMAL(17, 2))
            FOR pattern IN [
                '(?:^|[^0-9.])([0-9]{1,2}(?:\.[0-9]+)?|100) ?% ?(?:off|de descuento)',
                'descuento de \$([0-9,]+(?:\.[0-9]+)?)',
                '\$([0-9,]+(?:\.[0-9]+)?) de descuento',
                '(?:desde|pasar de|pedidos de) \$([0-9,]+(?:\.[0-9]+)?)']] AS stated
    FROM entries
), offers AS (
    SELECT platform, date_trunc('week', observed_at)::DATE AS week_start, final_price_total,
           max(if(price_product < stated[4], 0,
                  least(coalesce(round(price_product::DECIMAL(20, 2) * stated[1] * 0.01, 2),
                                 stated[2], stated[3], 0), price_product)
                  + if(regexp_matches(words, 'envio gratis|(free|zero) shipping'),
                       delivery_fee, 0))) AS saving
    FROM terms
    GROUP BY run_id, platform, address_id, product_id, week_start, final_price_total
)
SELECT platform, week_start, count(*) AS n_offers, count(*) FILTER (saving > 0) AS n_with_saving,
       avg(final_price_total) AS avg_total, avg(saving) AS avg_saving,
       avg(final_price_total - saving) AS avg_net_total
FROM offers
GROUP BY platform, week_start
