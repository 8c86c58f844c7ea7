-- In cents the quartiles and fences are multiples of an eighth, which doubles hold exactly.
WITH prices AS (
    SELECT *, (price_product * 100)::BIGINT AS cents FROM {{distinct_valid_records}}
), fences AS (
    SELECT platform, product_id, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM prices
    GROUP BY platform, product_id
)
SELECT run_id, platform, address_id, product_id, price_product,
       low / 100 AS low_fence, high / 100 AS high_fence
FROM prices JOIN fences USING (platform, product_id)
WHERE cents < low OR cents > high
