-- The imported records, with their run told by its folder and start.
WITH kept AS (
    SELECT r.* EXCLUDE (file_id, is_chosen, file_name, record_pos), written_at AS loaded_at
    FROM {{snapshot_records}} r JOIN (SELECT file_id, written_at FROM snapshot_files) USING (file_id)
    WHERE platform IS NOT NULL AND address_id IS NOT NULL AND product_id IS NOT NULL
      AND observed_at IS NOT NULL AND scrape_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, platform, address_id, product_id, observed_at
                               ORDER BY written_at, r.file_id, record_pos) = 1
), moments AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY folder ORDER BY observed_at) AS pause
    FROM (SELECT DISTINCT folder, observed_at FROM kept)
), sessions AS (
    SELECT folder, observed_at,
           count(*) FILTER (pause > INTERVAL 2 HOURS)
               OVER (PARTITION BY folder ORDER BY observed_at) AS session_no
    FROM moments
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY folder, session_no, platform, address_id, product_id
                                 ORDER BY observed_at) AS run_no
    FROM kept JOIN sessions USING (folder, observed_at)
)
SELECT folder, min(observed_at) OVER (PARTITION BY folder, session_no, run_no) AS run_started_at,
       * EXCLUDE (folder, session_no, run_no)
FROM numbered
