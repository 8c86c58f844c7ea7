WITH counted AS (
    SELECT run_id, list_id, coalesce(size, 0) AS n_addresses,
           (SELECT count(*) FROM products WHERE list_contains(product_ids, product_id))
               AS n_products,
           [c FOR c IN ['Miraluna', 'Norvalle', 'Valdoria']
            IF NOT list_contains(coalesce(cities, []), c)] AS missing_cities
    FROM runs
    LEFT JOIN (SELECT list_id, count(*) AS size, list(city) AS cities FROM addresses GROUP BY ALL)
        USING (list_id)
)
SELECT *, n_addresses BETWEEN 20 AND 50 AND n_products >= 3 AND len(missing_cities) = 0 AS passed
FROM counted
