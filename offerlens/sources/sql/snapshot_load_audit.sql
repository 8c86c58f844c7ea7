SELECT folder, count(*) AS n_files, count(*) FILTER (is_chosen) AS n_chosen,
       count(*) FILTER (is_chosen AND objects IS NULL) AS n_unreadable,
       coalesce(sum(len(objects)) FILTER (is_chosen), 0)::BIGINT AS n_records,
       combined_file, n_records > 0 AS can_report
FROM {{snapshot_contents}}
GROUP BY folder, combined_file
