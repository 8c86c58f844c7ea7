WITH sightings AS (SELECT * FROM {{promo_sightings}} WHERE city IS NOT NULL),
pauses AS (
    SELECT *, seen_on - lag(seen_on) OVER (PARTITION BY platform, city, promo_text ORDER BY seen_on)
                  AS pause
    FROM (SELECT DISTINCT platform, city, promo_text, seen_on FROM sightings)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 7)
                  OVER (PARTITION BY platform, city, promo_text ORDER BY seen_on) AS campaign
    FROM pauses
)
SELECT platform, city, promo_text, min(seen_on) AS first_date, max(seen_on) AS last_date,
       count(DISTINCT seen_on) AS n_days_seen, count(*) AS n_sightings,
       count(DISTINCT address_id) AS n_addresses
FROM sightings JOIN numbered USING (platform, city, promo_text, seen_on)
GROUP BY platform, city, promo_text, campaign
