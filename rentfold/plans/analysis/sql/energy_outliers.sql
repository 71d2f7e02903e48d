-- uses: accepted_meter_readings
SELECT reading_id, unit_id, property_id, month, energy_kwh / floor_area_sqm AS intensity,
       median(intensity) OVER (PARTITION BY property_id, month) AS median_intensity
FROM accepted_meter_readings
QUALIFY intensity > 3 * median_intensity
