-- The menu lines that hold an amount, with the first one.
SELECT capture_id, pos, lower(line_text) AS words,
       regexp_extract(line_text, '\$[\t-\r\x{85}\p{Z}]*([0-9,]+(\.[0-9]+)?)', 1) AS digits,
       try_cast(replace(digits, ',', '') AS DECIMAL(17, 2))::DECIMAL(18, 2) AS price
FROM menu_lines
WHERE digits <> ''
