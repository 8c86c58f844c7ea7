WITH cells AS (
    SELECT zone_type, zone_label, ord AS zone_ord,
           round(avg(cents) FILTER (platform = 'own')) / 100 AS own_total,
           round(avg(cents) FILTER (platform = 'rival_a')) / 100 AS rival_a_total,
           round(avg(cents) FILTER (platform = 'rival_b')) / 100 AS rival_b_total
    FROM (SELECT *, (final_price_total * 100)::BIGINT AS cents FROM {{focus_or_all_records}})
    JOIN zone_types USING (zone_type)
    GROUP BY zone_type, zone_label, ord
)
SELECT *,
       coalesce('$' || round(own_total)::BIGINT, 'N/D') AS own_text,
       coalesce('$' || round(rival_a_total)::BIGINT, 'N/D') AS rival_a_text,
       coalesce('$' || round(rival_b_total)::BIGINT, 'N/D') AS rival_b_text,
       0.95 * min(least(own_total, rival_a_total, rival_b_total)) OVER () AS scale_min,
       1.05 * max(greatest(own_total, rival_a_total, rival_b_total)) OVER () AS scale_max
FROM cells
WHERE coalesce(own_total, rival_a_total, rival_b_total) IS NOT NULL
