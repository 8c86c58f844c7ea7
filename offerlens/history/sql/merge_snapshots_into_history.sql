WITH identities AS (
    SELECT platform, address_id, product_id, observed_at,
           bool_or(NOT from_file) AS was_there, bool_or(from_file) AS in_files
    FROM (SELECT platform, address_id, product_id, observed_at, false AS from_file FROM observations
          UNION ALL
          SELECT platform, address_id, product_id, observed_at, true FROM {{snapshot_records}})
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT platform, observed_at::DATE AS obs_date, count(*) FILTER (was_there) AS n_before,
       count(*) FILTER (was_there AND in_files) AS n_matched,
       count(*) FILTER (NOT was_there) AS n_inserted, count(*) AS n_after
FROM identities
GROUP BY ALL
