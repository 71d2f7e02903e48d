-- uses: checked_stage_rows
WITH candidates AS (
    SELECT * EXCLUDE (broken) FROM checked_stage_rows WHERE broken IN ([], ['primary_key'])
    UNION ALL BY NAME FROM fact_property_month
), facts AS (
    SELECT DISTINCT ON (property_id, month) * FROM candidates ORDER BY ALL DESC NULLS LAST
), totals AS (
    SELECT month, sum(COLUMNS('_units$|_orders$'))::BIGINT, sum(COLUMNS('_usd$|_kwh$|_area_'))::DECIMAL(28, 2)
    FROM facts
    GROUP BY ALL
)
SELECT month, total_units, occupied_units, occupied_units / nullif(total_units, 0) AS occupancy_rate,
       earned_monthly_rent_usd, sla_eligible_orders, sla_compliant_orders, open_orders,
       sla_compliant_orders / nullif(sla_eligible_orders, 0) AS sla_compliance_rate,
       energy_kwh, floor_area_sqm, energy_kwh / nullif(floor_area_sqm, 0) AS energy_intensity_kwh_sqm
FROM totals
