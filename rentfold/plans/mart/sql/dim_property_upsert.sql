-- uses: accepted_properties
SELECT a.*, CASE WHEN d.property_id IS NULL THEN 'inserted'
                 WHEN a.property_name = d.property_name AND a.city = d.city THEN 'unchanged'
                 ELSE 'updated' END AS load_action
FROM accepted_properties a LEFT JOIN dim_property d USING (property_id)
UNION ALL
SELECT *, 'retained' FROM dim_property ANTI JOIN accepted_properties USING (property_id)
