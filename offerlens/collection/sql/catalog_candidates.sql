WITH items AS (
    SELECT restaurant, capture_id, min(price) AS lowest,
           regexp_replace(
               regexp_extract(
                   regexp_replace(words, '((desde|a partir de|precio:?) *)?(mxn? ?)?\$', '$'),
                   '^[^\n·$]*'),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM {{priced_menu_lines}}
    JOIN {{match_store_card}} USING (capture_id)
    ANTI JOIN (SELECT capture_id, pos FROM {{product_mentions}}) USING (capture_id, pos)
    WHERE match_kind = 'name' AND price IS NOT NULL
    GROUP BY ALL
), texts AS (
    SELECT restaurant, text, count(*) AS n FROM items WHERE text <> '' GROUP BY ALL
), named AS (
    SELECT restaurant, long.text, first(short.text ORDER BY short.n DESC, short.text) AS item
    FROM texts long JOIN texts short USING (restaurant)
    WHERE long.text = short.text
       OR starts_with(long.text, short.text || ' ') AND len(string_split(short.text, ' ')) <= 12
    GROUP BY ALL
)
SELECT restaurant, item, count(*) AS n_menus, avg(lowest) AS avg_price
FROM (SELECT restaurant, item, capture_id, min(lowest) AS lowest
      FROM items JOIN named USING (restaurant, text) GROUP BY ALL)
GROUP BY ALL
