SELECT platform, city, count(*) AS n_records,
       count(*) FILTER (restaurant_available) AS n_available,
       avg(restaurant_available::INT * 100) AS availability_pct
FROM observations
WHERE city IS NOT NULL
GROUP BY platform, city
