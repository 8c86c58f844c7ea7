WITH pages AS (
    SELECT platform, captured_at::DATE AS capture_date,
           epoch(captured_at - lag(captured_at) OVER (
               PARTITION BY platform ORDER BY captured_at, capture_id)) AS gap
    FROM captures JOIN (SELECT DISTINCT visit_id, platform FROM visits) USING (visit_id)
)
SELECT platform, capture_date, count(*) AS n_pages, count(*) FILTER (gap < 2) AS n_too_soon,
       min(gap) AS min_gap_seconds
FROM pages
GROUP BY ALL
