-- uses: curated_cells
WITH stored_cells AS (
    FROM (SELECT property_id, month, COLUMNS(* EXCLUDE (property_id, month))::DOUBLE FROM fact_property_month)
    UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (property_id, month))))
)
FROM curated_cells JOIN stored_cells USING (property_id, month, column_name)
WHERE coalesce(abs(curated_value - stored_value) > 1e-7 + 1e-9 * abs(curated_value),
               curated_value IS DISTINCT FROM stored_value)
