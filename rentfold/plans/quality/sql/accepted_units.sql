-- uses: judged_units
SELECT unit_id, property_id, floor_area_sqm, active = '1' AS is_active, city
FROM judged_units JOIN accepted_properties USING (property_id)
WHERE reasons = []
