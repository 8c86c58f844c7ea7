SELECT platform, fee_rule, count(*) AS n_pages, count(fee) AS n_read,
       count(*) FILTER (fee = 0) AS n_free, avg(fee) AS avg_fee
FROM {{fee_readings}}
UNPIVOT INCLUDE NULLS (fee FOR fee_rule IN (number_first, free_first, zero_prefix))
WHERE platform IS NOT NULL AND fee_text IS NOT NULL
GROUP BY platform, fee_rule
