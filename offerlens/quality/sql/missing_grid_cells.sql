WITH planned AS (
    SELECT run_id, platform, address_id, unnest(list_distinct(product_ids)) AS product_id
    FROM {{planned_visits}}
    WHERE normalised
), observed AS (
    SELECT run_id, platform, address_id, product_id FROM observations
)
SELECT *, 'missing' AS problem FROM (FROM planned EXCEPT FROM observed)
UNION ALL
SELECT *, 'unplanned' FROM (FROM observed EXCEPT FROM planned)
