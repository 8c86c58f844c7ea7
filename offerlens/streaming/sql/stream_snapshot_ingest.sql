SELECT * EXCLUDE (is_chosen, folder, file_name)
FROM {{snapshot_records}}
WHERE NOT starts_with(file_name, 'combined_')
