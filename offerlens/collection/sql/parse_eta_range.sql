WITH texts AS (
    SELECT capture_id, [t FOR t IN eta_texts IF t IS NOT NULL][1] AS eta_text FROM captures
), numbers AS (
    SELECT *,
           regexp_replace(eta_text, '[\t-\r\x{85}\p{Z}]', ' ', 'g') AS spaced,
           try_cast(regexp_extract(spaced, '([0-9]+) *[-–] *([0-9]+)', 1) AS DOUBLE) AS low,
           try_cast(regexp_extract(spaced, '([0-9]+) *[-–] *([0-9]+)', 2) AS DOUBLE) AS high,
           try_cast(regexp_extract(spaced, '([0-9]+) *min', 1) AS DOUBLE) AS single,
           coalesce(greatest(low, high), single) <= 999999999 AS is_sane
    FROM texts
)
SELECT capture_id, eta_text,
       if(is_sane, coalesce(low, single), NULL)::INT AS estimated_delivery_min,
       if(is_sane, coalesce(high, single + 10), NULL)::INT AS estimated_delivery_max
FROM numbers
