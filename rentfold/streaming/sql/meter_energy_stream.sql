-- uses: accepted_meter_readings
SELECT property_id, month, count(*) AS reading_count, sum(r.energy_kwh) AS energy_kwh,
       sum(r.energy_kwh) / (SELECT sum(floor_area_sqm) FROM accepted_units u WHERE u.property_id = r.property_id)
           AS energy_intensity_kwh_sqm
FROM accepted_meter_readings r
GROUP BY property_id, month
