-- uses: accepted_meter_readings, unit_month_snapshot
SELECT r.property_id, month,
       CASE occupied WHEN 1 THEN 'occupied' WHEN 0 THEN 'vacant' ELSE 'inactive' END AS unit_state,
       count(*) AS metered_units, sum(r.energy_kwh) AS energy_kwh, sum(floor_area_sqm) AS metered_area_sqm,
       sum(r.energy_kwh) / sum(floor_area_sqm) AS energy_intensity_kwh_sqm
FROM accepted_meter_readings r LEFT JOIN unit_month_snapshot USING (unit_id, month)
GROUP BY ALL
