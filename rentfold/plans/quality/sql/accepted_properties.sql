-- uses: judged_properties
SELECT property_id, property_name, city FROM judged_properties WHERE reasons = []
