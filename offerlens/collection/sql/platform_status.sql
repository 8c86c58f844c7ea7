SELECT platform, count(*) AS n_records,
       count(*) FILTER (scrape_status = 'success') AS n_success,
       count(*) FILTER (scrape_status = 'error') AS n_error,
       count(*) FILTER (restaurant_available) AS n_valid,
       (100 * n_valid // n_records)::INT AS valid_pct
FROM observations
GROUP BY ROLLUP (platform)
HAVING count(*) > 0
