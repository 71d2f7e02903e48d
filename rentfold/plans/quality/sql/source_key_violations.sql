-- uses: raw_fields
WITH per_column AS (
    SELECT source, id, column_name, count(*) AS row_count,
           count(DISTINCT raw_field) AS raw_values, count(DISTINCT field) AS trimmed_values
    FROM raw_fields
    GROUP BY ALL
)
SELECT source, id AS record_id, row_count,
       CASE WHEN id = '' THEN 'missing' WHEN max(raw_values) = 1 THEN 'repeated'
            WHEN max(trimmed_values) = 1 THEN 'padding' ELSE 'conflict' END AS problem,
       string_agg(column_name, ';' ORDER BY column_name) FILTER (trimmed_values > 1) AS conflicting_columns
FROM per_column
WHERE id = '' OR row_count > 1
GROUP BY source, id, row_count
