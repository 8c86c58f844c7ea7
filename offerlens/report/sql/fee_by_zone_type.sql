SELECT platform_label, zone_type, zone_label, z.ord AS zone_ord,
       round(avg((delivery_fee * 100)::BIGINT)) / 100 AS avg_fee,
       '$' || round(avg_fee)::BIGINT AS fee_label
FROM {{valid_records}} JOIN platforms USING (platform) JOIN zone_types z USING (zone_type)
GROUP BY platform_label, zone_type, zone_label, z.ord
