-- Each priced menu line with every product of its restaurant that it mentions.
SELECT DISTINCT capture_id, product_id, pos, price
FROM (SELECT capture_id, product_id, unnest(coalesce(search_terms, [product_name])) AS term
      FROM captures JOIN products USING (restaurant))
JOIN {{priced_menu_lines}} USING (capture_id)
WHERE contains(words, lower(term))
