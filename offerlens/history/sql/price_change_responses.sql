WITH steps AS (
    SELECT run_id, platform, address_id, product_id, observed_at,
           price_product - lag(price_product) OVER (
               PARTITION BY platform, address_id, product_id ORDER BY observed_at, run_id) AS step,
           row_number() OVER (ORDER BY observed_at, run_id, platform) AS place
    FROM {{distinct_valid_records}}
    WHERE price_product > 0 AND platform IN ('own', 'rival_a', 'rival_b')
    QUALIFY step <> 0
), responses AS (
    SELECT c.platform, c.leader, if(c.step > 0, 'rise', 'cut') AS direction,
           if(sign(l.step) = sign(c.step) AND l.observed_at >= c.observed_at - INTERVAL 7 DAYS,
              epoch(c.observed_at - l.observed_at) / 3600, NULL) AS lag_hours
    FROM (SELECT *, unnest(['own', 'rival_a', 'rival_b']) AS leader FROM steps) c
    LEFT JOIN steps l
        ON l.platform = c.leader AND l.address_id = c.address_id AND l.product_id = c.product_id
           AND l.place < c.place AND l.run_id <> c.run_id
    WHERE c.leader <> c.platform
    QUALIFY row_number() OVER (PARTITION BY c.place, c.leader ORDER BY l.place DESC) = 1
)
SELECT platform, leader, direction, count(*) AS n_changes, count(lag_hours) AS n_following,
       avg(lag_hours) AS avg_lag_hours
FROM responses
GROUP BY ALL
