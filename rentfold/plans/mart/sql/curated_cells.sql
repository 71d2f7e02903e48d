-- The curated table with one row per value.
-- uses: property_month_kpis
FROM (SELECT property_id, month, COLUMNS(* EXCLUDE (property_id, month))::DOUBLE FROM property_month_kpis)
UNPIVOT INCLUDE NULLS (curated_value FOR column_name IN (COLUMNS(* EXCLUDE (property_id, month))))
