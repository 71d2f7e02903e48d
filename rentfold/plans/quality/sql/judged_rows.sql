-- The rows of all five sources, with their id, their parent's id, their amount and their reasons.
-- uses: judged_leases, judged_work_orders, judged_meter_readings
SELECT 'properties' AS source, property_id AS record_id, NULL AS parent_id, NULL AS amount, reasons
FROM judged_properties
UNION ALL SELECT 'units', unit_id, property_id, NULL, reasons FROM judged_units
UNION ALL SELECT 'leases', lease_id, unit_id, monthly_rent_usd, reasons FROM judged_leases
UNION ALL SELECT 'work_orders', work_order_id, unit_id, cost_usd, reasons FROM judged_work_orders
UNION ALL SELECT 'meter_readings', reading_id, unit_id, energy_kwh, reasons FROM judged_meter_readings
