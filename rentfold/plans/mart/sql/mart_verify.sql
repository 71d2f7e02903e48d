-- uses: curated_cells, mart_load
WITH mart_cells AS (
    FROM (
        SELECT property_id, month, COLUMNS(* EXCLUDE (property_id, month))::DOUBLE
        FROM mart_load SEMI JOIN reporting_months USING (month)
    )
    UNPIVOT INCLUDE NULLS (mart_value FOR column_name IN (COLUMNS(* EXCLUDE (property_id, month))))
), compared AS (
    SELECT property_id, month, column_name, c.column_name IS NOT NULL AS curated, m.column_name IS NOT NULL AS loaded,
           coalesce(abs(curated_value - mart_value) <= 1e-7 + 1e-9 * abs(curated_value),
                    curated_value IS NOT DISTINCT FROM mart_value) AS agrees
    FROM curated_cells c FULL JOIN mart_cells m USING (property_id, month, column_name)
)
SELECT property_id, month,
       CASE WHEN NOT bool_or(loaded) THEN 'only_curated' WHEN NOT bool_or(curated) THEN 'only_mart'
            WHEN bool_and(agrees) THEN 'match' ELSE 'differs' END AS status,
       string_agg(column_name, ';' ORDER BY column_name) FILTER (curated AND loaded AND NOT agrees) AS differing_columns
FROM compared
GROUP BY property_id, month
