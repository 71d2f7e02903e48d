-- uses: applied_stage_rows
WITH versions AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (property_id, month, last_load_id))) AS figures
    FROM (FROM applied_stage_rows UNION ALL BY NAME FROM fact_property_month)
), chained AS (
    SELECT *, lag(figures) OVER (PARTITION BY property_id, month ORDER BY last_load_id NULLS FIRST) AS earlier
    FROM versions
)
SELECT last_load_id AS load_id, property_id, month,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier IS NOT DISTINCT FROM figures THEN 'unchanged'
            ELSE 'updated' END AS load_action,
       occupied_units, earlier.occupied_units AS previous_occupied_units,
       earned_monthly_rent_usd, earlier.earned_monthly_rent_usd AS previous_rent_usd,
       energy_kwh, earlier.energy_kwh AS previous_energy_kwh
FROM chained
WHERE last_load_id IS NOT NULL
