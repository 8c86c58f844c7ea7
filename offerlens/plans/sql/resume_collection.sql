SELECT run_id, platform, address_id,
       if(count(visit_id) = 0, 'never_visited', 'failed') AS reason,
       count(DISTINCT visit_id) AS n_attempts,
       max(visited_at) AS last_attempt_at
FROM {{planned_visits}} LEFT JOIN visits USING (run_id, platform, address_id)
WHERE NOT normalised
GROUP BY run_id, platform, address_id
HAVING count(*) FILTER (site_loaded AND failure IS NULL) = 0
