SELECT f.property_id, f.month, f.occupied_units / nullif(f.total_units, 0) AS occupancy_rate,
       max(e.occupied_units / nullif(e.total_units, 0)) FILTER (e.month = f.month - INTERVAL 1 MONTH)
           AS previous_occupancy_rate,
       max(f.earned_monthly_rent_usd / nullif(e.earned_monthly_rent_usd, 0))
           FILTER (e.month = f.month - INTERVAL 12 MONTH) AS rent_vs_last_year,
       sum(e.sla_compliant_orders) FILTER (e.month > f.month - INTERVAL 3 MONTH)
           / nullif(sum(e.sla_eligible_orders) FILTER (e.month > f.month - INTERVAL 3 MONTH), 0) AS sla_rate_3m,
       (sum(e.energy_kwh) FILTER (e.month > f.month - INTERVAL 12 MONTH))::DECIMAL(28, 2) AS energy_kwh_12m,
       count(*) FILTER (e.month > f.month - INTERVAL 12 MONTH) AS months_in_12m
FROM fact_property_month f JOIN fact_property_month e ON e.property_id = f.property_id AND e.month <= f.month
GROUP BY f.property_id, f.month, f.occupied_units, f.total_units
