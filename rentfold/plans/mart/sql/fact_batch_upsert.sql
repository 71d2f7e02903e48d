-- uses: applied_stage_rows
FROM (FROM applied_stage_rows UNION ALL BY NAME FROM fact_property_month)
QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY last_load_id DESC NULLS LAST) = 1
