WITH sightings AS (
    SELECT *, lag(price_product) OVER offer IS DISTINCT FROM price_product AS is_change
    FROM {{distinct_valid_records}}
    WHERE price_product IS NOT NULL
    WINDOW offer AS (PARTITION BY platform, address_id, product_id ORDER BY observed_at, run_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER offer AS period_no
    FROM sightings
    WINDOW offer AS (PARTITION BY platform, address_id, product_id ORDER BY observed_at, run_id)
)
SELECT platform, address_id, product_id, period_no, price_product,
       lag(price_product) OVER periods AS previous_price, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER periods AS valid_to, count(*) AS n_records
FROM numbered
GROUP BY platform, address_id, product_id, period_no, price_product
WINDOW periods AS (PARTITION BY platform, address_id, product_id ORDER BY period_no)
