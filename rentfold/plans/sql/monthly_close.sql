-- uses: mart_load
WITH totals AS (
    SELECT month, sum(COLUMNS('_units$|_orders$'))::BIGINT, sum(COLUMNS('_usd$|_kwh$|_area_'))::DECIMAL(28, 2)
    FROM mart_load SEMI JOIN reporting_months USING (month)
    GROUP BY ALL
)
SELECT month, total_units, occupied_units, occupied_units / nullif(total_units, 0) AS occupancy_rate,
       earned_monthly_rent_usd, sla_eligible_orders, sla_compliant_orders, open_orders,
       sla_compliant_orders / nullif(sla_eligible_orders, 0) AS sla_compliance_rate,
       energy_kwh, floor_area_sqm, energy_kwh / nullif(floor_area_sqm, 0) AS energy_intensity_kwh_sqm
FROM totals
