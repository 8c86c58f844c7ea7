SELECT * EXCLUDE (file_id, is_chosen) FROM {{snapshot_records}} WHERE is_chosen
