-- Each capture's fee text with the fee under every reading rule.
WITH texts AS (
    SELECT capture_id, platform, [t FOR t IN fee_texts IF t IS NOT NULL][1] AS fee_text
    FROM captures LEFT JOIN (SELECT DISTINCT * FROM visits) USING (visit_id)
), numbers AS (
    SELECT *,
           regexp_extract(fee_text, '[0-9,]+(\.[0-9]+)?') AS digits,
           try_cast(replace(digits, ',', '') AS DECIMAL(17, 2))::DECIMAL(18, 2) AS amount,
           contains(lower(fee_text), 'gratis') AS gratis
    FROM texts
)
SELECT capture_id, platform, fee_text,
       CASE WHEN digits <> '' THEN amount
            WHEN gratis OR contains(lower(fee_text), 'free') THEN 0 END
           AS number_first,
       if(gratis, 0, amount) AS free_first,
       if(gratis OR contains(fee_text, '$0'), 0, amount) AS zero_prefix
FROM numbers
