WITH cards AS (
    SELECT platform,
           unnest(['focus_price', 'avg_fee', 'avg_eta', 'free_pct']) AS kpi,
           platform_label,
           unnest([focus_price, avg_fee, avg_eta, free_pct]) AS kpi_value,
           unnest(['%.2f', '%.2f', '%.1f', '%.1f']) AS pattern
    FROM platforms LEFT JOIN {{kpi_by_platform}} USING (platform)
)
SELECT * EXCLUDE (pattern), coalesce(printf(pattern, kpi_value), '—') AS display_text FROM cards
