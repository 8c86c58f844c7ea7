-- Each run with every platform and address that it plans.
SELECT r.*, address_id
FROM (SELECT *, unnest(list_distinct(platform_keys)) AS platform FROM runs) r
JOIN (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos, address_id) AS place
      FROM addresses) USING (list_id)
WHERE coalesce(address_limit, 0) <= 0 OR place <= address_limit
