-- Each non-blank entry in the promotion list of a valid record.
SELECT *, lower(promo_text) AS words
FROM (SELECT platform, unnest(discounts_active) AS promo_text FROM {{valid_records}})
WHERE regexp_matches(promo_text, '[^\t-\r\x{85}\p{Z}]')
