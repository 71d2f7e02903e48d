-- uses: accepted_meter_readings, reporting_months
WITH unit_months AS (
    SELECT property_id, month, unit_id, floor_area_sqm,
           EXISTS (FROM accepted_meter_readings r WHERE r.unit_id = u.unit_id AND r.month = m.month) AS metered,
           EXISTS (FROM judged_meter_readings r WHERE r.unit_id = u.unit_id AND r.month = m.month) AS heard
    FROM accepted_properties LEFT JOIN accepted_units u USING (property_id), reporting_months m
)
SELECT property_id, month, count(unit_id) AS expected_units, count(unit_id) FILTER (metered) AS metered_units,
       count(unit_id) FILTER (heard AND NOT metered) AS quarantined_units,
       count(unit_id) FILTER (NOT heard) AS silent_units,
       sum(if(metered, floor_area_sqm, 0)) / sum(floor_area_sqm) AS area_coverage
FROM unit_months
GROUP BY ALL
