SELECT count(*) AS n_records,
       count(*) FILTER (restaurant_available) AS n_valid,
       count(DISTINCT address_id) AS n_addresses,
       count(DISTINCT city) AS n_cities,
       (SELECT list_sort(list(coalesce(platform_label, platform)))
        FROM (SELECT DISTINCT platform FROM observations) LEFT JOIN platforms USING (platform)
       ) AS platform_labels
FROM observations
