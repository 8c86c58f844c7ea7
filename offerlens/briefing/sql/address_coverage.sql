WITH members AS (
    SELECT 'city' AS dimension, city AS member, city AS member_label FROM addresses
    UNION ALL
    SELECT 'zone_type', zone_type, coalesce(zone_label, zone_type)
    FROM addresses LEFT JOIN zone_types USING (zone_type)
)
SELECT dimension, member, member_label, count(*) AS n_addresses,
       (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, member))::INT
           AS member_rank
FROM members
WHERE member IS NOT NULL
GROUP BY dimension, member, member_label
