SELECT *, n_addresses * n_products * n_platforms AS n_records
FROM (
    SELECT list_id, count(*) AS n_addresses, count(DISTINCT city) AS n_cities,
           (SELECT count(*) FROM products) AS n_products,
           (SELECT count(*) FROM platforms) AS n_platforms
    FROM addresses
    GROUP BY list_id
)
