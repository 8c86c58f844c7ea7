WITH verdicts AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS rule_no,
           unnest([if(product_id = 'torre_doble', price_product BETWEEN 70 AND 180, NULL),
                   delivery_fee BETWEEN 0 AND 80,
                   estimated_delivery_min BETWEEN 10 AND 70,
                   estimated_delivery_min <= estimated_delivery_max,
                   final_price_total >= price_product]) AS holds
    FROM {{valid_records}}
)
SELECT rule, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_failed
FROM (VALUES (1, 'price_range'), (2, 'fee_range'), (3, 'eta_range'), (4, 'eta_order'),
             (5, 'total_covers_price')) rules(rule_no, rule)
LEFT JOIN verdicts USING (rule_no)
GROUP BY rule
