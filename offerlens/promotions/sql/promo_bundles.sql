-- Every subset of every record's promotions is listed and counted.
WITH RECURSIVE sightings AS (
    SELECT *, count(*) OVER (PARTITION BY platform, promo_text) / base AS single_support
    FROM {{promo_sightings}}
    JOIN (SELECT platform, count(*) AS base FROM {{distinct_valid_records}} GROUP BY platform)
        USING (platform)
), subsets AS (
    SELECT run_id, platform, address_id, product_id, base,
           [promo_text] AS promo_texts, single_support AS by_chance
    FROM sightings
    UNION ALL
    SELECT run_id, platform, address_id, product_id, base,
           list_append(promo_texts, promo_text), by_chance * single_support
    FROM subsets JOIN sightings USING (run_id, platform, address_id, product_id, base)
    WHERE promo_text > promo_texts[-1]
)
SELECT platform, promo_texts, count(*) AS n_rows, n_rows / base AS support,
       support / min(by_chance) AS lift
FROM subsets
WHERE len(promo_texts) >= 2
GROUP BY platform, promo_texts, base
HAVING 200 * count(*) >= base
