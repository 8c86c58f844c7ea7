-- Each distinct valid record with each of its distinct stripped promotions.
SELECT DISTINCT *
FROM (SELECT run_id, platform, address_id, product_id, city, observed_at::DATE AS seen_on,
             regexp_replace(unnest(discounts_active),
                            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS promo_text
      FROM {{valid_records}})
WHERE promo_text <> ''
