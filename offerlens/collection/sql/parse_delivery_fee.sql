SELECT capture_id, platform, fee_text,
       CASE fee_rule
           WHEN 'number_first' THEN number_first
           WHEN 'free_first' THEN free_first
           WHEN 'zero_prefix' THEN zero_prefix
       END AS delivery_fee
FROM {{fee_readings}} LEFT JOIN platforms USING (platform)
