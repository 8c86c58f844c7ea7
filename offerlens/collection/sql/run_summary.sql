SELECT run_id, count(*) AS n_records, count(*) FILTER (restaurant_available) AS n_valid,
       (100 * n_valid // n_records)::INT AS valid_pct,
       list_sort(list(DISTINCT platform)) AS platform_keys,
       coalesce(list_sort(list(DISTINCT city) FILTER (city <> '')), []) AS cities
FROM observations
GROUP BY run_id
