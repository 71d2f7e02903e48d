-- uses: unit_month_snapshot, accepted_work_orders, accepted_meter_readings
WITH occupancy AS (
    SELECT property_id, month, count(*) AS units, count(lease_id) AS let, sum(monthly_rent_usd) AS rent
    FROM unit_month_snapshot
    GROUP BY ALL
), orders AS (
    SELECT property_id, month, count(*) FILTER (resolved) AS done, count(*) FILTER (compliant) AS in_time,
           count(*) FILTER (resolved AND response_hours IS NULL) AS unanswered,
           count(*) FILTER (NOT resolved) AS waiting
    FROM accepted_work_orders
    GROUP BY ALL
), energy AS (
    SELECT property_id, month, sum(energy_kwh) AS kwh FROM accepted_meter_readings GROUP BY ALL
), areas AS (
    SELECT property_id, sum(floor_area_sqm) AS area FROM accepted_units GROUP BY ALL
)
SELECT property_id, month, coalesce(units, 0) AS total_units, coalesce(let, 0) AS occupied_units,
       coalesce(rent, 0) AS earned_monthly_rent_usd, coalesce(done, 0) AS resolved_orders,
       coalesce(done, 0) AS sla_eligible_orders, coalesce(in_time, 0) AS sla_compliant_orders,
       coalesce(done - in_time, 0) AS sla_noncompliant_orders, coalesce(unanswered, 0) AS missing_response_orders,
       coalesce(waiting, 0) AS open_orders, coalesce(kwh, 0) AS energy_kwh, area AS floor_area_sqm,
       let / units AS occupancy_rate, in_time / nullif(done, 0) AS sla_compliance_rate,
       coalesce(kwh, 0) / area AS energy_intensity_kwh_sqm
FROM (FROM accepted_properties, reporting_months)
LEFT JOIN occupancy USING (property_id, month)
LEFT JOIN orders USING (property_id, month)
LEFT JOIN energy USING (property_id, month)
LEFT JOIN areas USING (property_id)
