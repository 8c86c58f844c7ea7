WITH pages AS (
    SELECT platform, captured_at::DATE AS capture_date,
           unnest(['fee', 'eta']) AS field_name, unnest([fee_texts, eta_texts]) AS texts
    FROM captures JOIN (SELECT DISTINCT * FROM visits) USING (visit_id)
    WHERE len(card_texts) > 0
)
SELECT platform, capture_date, field_name, count(*) AS n_pages,
       count(texts[1]) AS n_primary,
       count(*) FILTER (texts[1] IS NULL AND list_count(texts) > 0) AS n_fallback,
       count(*) FILTER (coalesce(list_count(texts), 0) = 0) AS n_absent
FROM pages
GROUP BY platform, capture_date, field_name
