SELECT * EXCLUDE (loaded_at)
FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM {{collect_observations}})
QUALIFY row_number() OVER (
    PARTITION BY run_id, platform, address_id, product_id
    ORDER BY visit_id IS NULL DESC, scrape_status = 'success' DESC, observed_at DESC, visit_id DESC
) = 1
