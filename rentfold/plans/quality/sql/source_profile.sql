-- uses: raw_fields
SELECT source, column_name, count(*) AS row_count, count(*) FILTER (field = '') AS blank_values,
       if(is_id, count(*) - count(DISTINCT raw_field), NULL) AS duplicate_identifiers
FROM raw_fields
GROUP BY source, column_name, is_id
