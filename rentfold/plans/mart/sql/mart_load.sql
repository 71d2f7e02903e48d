-- Amounts pass through text, so that their shortest decimal form is what gets rounded.
-- uses: property_month_kpis
WITH merged AS (
    SELECT property_id, month, COLUMNS('_units$|_orders$')::INTEGER,
           COLUMNS(['earned_monthly_rent_usd', 'energy_kwh', 'floor_area_sqm'])::VARCHAR::DECIMAL(18, 2)
    FROM property_month_kpis
    UNION ALL BY NAME
    FROM fact_property_month ANTI JOIN property_month_kpis USING (property_id, month)
)
SELECT property_id, month, total_units, occupied_units, earned_monthly_rent_usd, COLUMNS('_orders$'),
       energy_kwh, floor_area_sqm,
       occupied_units / nullif(total_units, 0) AS occupancy_rate,
       sla_compliant_orders / nullif(sla_eligible_orders, 0) AS sla_compliance_rate,
       energy_kwh / nullif(floor_area_sqm, 0) AS energy_intensity_kwh_sqm
FROM merged
