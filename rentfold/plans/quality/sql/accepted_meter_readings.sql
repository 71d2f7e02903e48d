-- uses: judged_meter_readings
SELECT reading_id, month, energy_kwh, accepted_units.*
FROM judged_meter_readings JOIN accepted_units USING (unit_id)
WHERE reasons = []
