SELECT DISTINCT *, loaded_at > observed_at + INTERVAL 24 HOURS AS is_late FROM observations
