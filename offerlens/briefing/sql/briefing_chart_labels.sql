SELECT chart, platform, member, coalesce(platform_label, platform) AS legend,
       coalesce(zone_label, member) AS member_label, coalesce(z.ord, c.ord) AS member_ord,
       printf(CASE chart WHEN 'fee_by_zone' THEN '$%d'
                         WHEN 'eta_by_city' THEN '%d min'
                         ELSE '%d%%' END,
              round(figure)::BIGINT) AS value_label
FROM {{briefing_chart_series}}
LEFT JOIN zone_types z ON chart = 'fee_by_zone' AND member = zone_type
LEFT JOIN listed_cities c ON chart <> 'fee_by_zone' AND member = city
