SELECT address_id, restaurant,
       count(DISTINCT run_id) FILTER (platform = 'own') AS n_own_runs,
       list_sort(list(DISTINCT platform) FILTER (restaurant_available)) AS rivals,
       max(observed_at) FILTER (restaurant_available) AS last_rival_seen
FROM observations
WHERE scrape_status <> 'error' AND restaurant IS NOT NULL AND restaurant_available IS NOT NULL
GROUP BY address_id, restaurant
HAVING NOT bool_or(restaurant_available) FILTER (platform = 'own') AND bool_or(restaurant_available)
