WITH badges AS (
    SELECT capture_id, generate_subscripts(promo_texts, 1) AS place,
           regexp_replace(unnest(promo_texts), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
               AS badge
    FROM captures
), kept AS (
    SELECT capture_id, list(badge ORDER BY place) AS tags
    FROM (SELECT capture_id, badge, min(place) AS place FROM badges GROUP BY capture_id, badge)
    WHERE length(badge) > 2
    GROUP BY capture_id
)
SELECT capture_id, coalesce(tags[:5], []) AS discounts_active,
       coalesce(len(tags), 0)::INT AS n_distinct
FROM captures LEFT JOIN kept USING (capture_id)
