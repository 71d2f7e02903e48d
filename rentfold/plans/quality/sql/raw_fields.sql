-- Every field of every raw table, untrimmed and trimmed, with its row's trimmed id.
WITH all_rows AS (
    SELECT 'properties' AS source, property_id AS id, 'property_id' AS id_column,
           t::MAP(VARCHAR, VARCHAR) AS fields
    FROM raw_properties t
    UNION ALL SELECT 'units', unit_id, 'unit_id', t::MAP(VARCHAR, VARCHAR) FROM raw_units t
    UNION ALL SELECT 'leases', lease_id, 'lease_id', t::MAP(VARCHAR, VARCHAR) FROM raw_leases t
    UNION ALL SELECT 'work_orders', work_order_id, 'work_order_id', t::MAP(VARCHAR, VARCHAR)
    FROM raw_work_orders t
    UNION ALL SELECT 'meter_readings', reading_id, 'reading_id', t::MAP(VARCHAR, VARCHAR)
    FROM raw_meter_readings t
), cells AS (
    SELECT * EXCLUDE (fields), unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS field
    FROM all_rows
)
SELECT source, column_name, column_name = id_column AS is_id, coalesce(field, '') AS raw_field,
       regexp_replace(coalesce(COLUMNS(['id', 'field']), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM cells
