WITH planned AS (
    SELECT run_id, platform, sum(len(list_distinct(product_ids))) AS n_cells
    FROM {{planned_visits}}
    GROUP BY run_id, platform
), delivered AS (
    SELECT run_id, platform, count(*) AS n_all, count(DISTINCT (address_id, product_id)) AS n_pairs
    FROM observations
    GROUP BY run_id, platform
)
SELECT run_id, platform, coalesce(n_cells, 0)::BIGINT AS n_expected, coalesce(n_all, 0) AS n_rows,
       coalesce(n_pairs, 0) AS n_distinct, n_rows = n_expected AS passed
FROM (SELECT run_id, unnest(list_distinct(platform_keys)) AS platform FROM runs WHERE normalised)
LEFT JOIN planned USING (run_id, platform)
LEFT JOIN delivered USING (run_id, platform)
