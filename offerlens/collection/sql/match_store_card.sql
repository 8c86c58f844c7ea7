WITH searched AS (
    SELECT *,
           list_position([contains(lower(c), lower(restaurant)) FOR c IN card_texts], true) AS hit
    FROM captures
)
SELECT capture_id, restaurant,
       CASE WHEN hit > 0 THEN 'name' WHEN len(card_texts) > 0 THEN 'first' ELSE 'none' END
           AS match_kind,
       CASE WHEN hit > 0 THEN hit WHEN len(card_texts) > 0 THEN 1 END AS card_pos,
       card_texts[card_pos] AS card_text
FROM searched
