-- The rows of the loads that pass every check, in the mart's types.
-- uses: checked_stage_rows, staged_load_precheck
SELECT property_id, month, COLUMNS('_units$')::INTEGER, earned_monthly_rent_usd, COLUMNS('_orders$')::INTEGER,
       energy_kwh, floor_area_sqm, load_id AS last_load_id
FROM checked_stage_rows
WHERE load_id IN (SELECT load_id FROM staged_load_precheck WHERE passed)
  AND load_id NOT IN (SELECT load_id FROM checked_stage_rows WHERE broken <> [])
