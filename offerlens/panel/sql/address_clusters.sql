-- Every pair of addresses is measured, and every chain of links followed.
WITH RECURSIVE placed AS (
    SELECT address_id, radians(lat) AS phi, radians(lng) AS lam
    FROM addresses
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
), links AS MATERIALIZED (
    SELECT a.address_id AS here, b.address_id AS there
    FROM placed a JOIN placed b ON abs(a.phi - b.phi) < 0.0001
    WHERE 2 * 6371000 * asin(least(1, sqrt(pow(sin((a.phi - b.phi) / 2), 2)
              + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)))) <= 100
), reached AS (
    SELECT address_id, address_id AS here FROM addresses
    UNION
    SELECT address_id, there FROM reached JOIN links USING (here)
)
SELECT address_id, cluster_id, count(*) OVER members AS n_addresses,
       count(DISTINCT list_id) OVER members AS n_lists
FROM (SELECT address_id, min(here) AS cluster_id FROM reached GROUP BY address_id)
JOIN addresses USING (address_id)
WINDOW members AS (PARTITION BY cluster_id)
