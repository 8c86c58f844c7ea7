SELECT *
FROM {{kpi_by_platform}}
UNPIVOT (
    kpi_value FOR kpi IN (focus_price, avg_price, avg_fee, avg_eta, free_pct, availability_pct)
)
