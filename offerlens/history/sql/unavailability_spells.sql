WITH checks AS (
    SELECT platform, address_id, restaurant, run_id, min(observed_at) AS checked_at,
           bool_or(restaurant_available) AS is_open
    FROM observations
    WHERE scrape_status <> 'error' AND restaurant IS NOT NULL AND restaurant_available IS NOT NULL
    GROUP BY ALL
), sequenced AS (
    SELECT *, count(*) FILTER (is_open) OVER store AS n_open, lead(checked_at) OVER store AS next_at
    FROM checks
    WINDOW store AS (PARTITION BY platform, address_id, restaurant ORDER BY checked_at, run_id)
)
SELECT platform, address_id, restaurant,
       row_number() OVER (PARTITION BY platform, address_id, restaurant ORDER BY n_open)
           AS spell_no,
       min(checked_at) AS first_closed_at, max(checked_at) AS last_closed_at, count(*) AS n_checks,
       last(next_at ORDER BY checked_at, run_id) AS reopened_at
FROM sequenced
WHERE NOT is_open
GROUP BY platform, address_id, restaurant, n_open
