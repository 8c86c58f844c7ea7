SELECT platform, time_bucket(INTERVAL 10 MINUTES, visited_at) AS window_start,
       count(*) AS n_visits, count(failure) AS n_failed,
       count(*) FILTER (failure IS NULL AND NOT site_loaded) AS n_unreachable,
       2 * (n_failed + n_unreachable) > n_visits AS is_outage
FROM (SELECT DISTINCT * FROM visits)
GROUP BY platform, window_start
