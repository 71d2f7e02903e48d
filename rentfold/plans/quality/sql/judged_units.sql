-- Every raw unit: its original text as raw_<column>, its parsed values and its list of reasons.
-- uses: accepted_properties
WITH texts AS (
    SELECT coalesce(COLUMNS(*), '') AS "raw_\0",
           regexp_replace(coalesce(COLUMNS(*), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\0"
    FROM raw_units
), marked AS (
    SELECT * EXCLUDE (floor_area_sqm),
           row_number() OVER (PARTITION BY texts) > 1 AS is_copy,
           if(floor_area_sqm ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(floor_area_sqm AS DOUBLE)),
              try_cast(floor_area_sqm AS DOUBLE), NULL) AS floor_area_sqm
    FROM texts
)
SELECT *, list_sort(list_distinct([
    if(is_copy, 'EXACT_DUPLICATE', NULL),
    if(NOT is_copy AND count_if(NOT is_copy) OVER (PARTITION BY unit_id) > 1, 'DUPLICATE_ID', NULL),
    if(unit_id = '', 'MISSING_ID', NULL),
    if(floor_area_sqm >= 0, NULL, 'INVALID_FLOOR_AREA_SQM'),
    if(floor_area_sqm = 0, 'ZERO_AREA', NULL),
    if(active IN ('0', '1'), NULL, 'INVALID_ACTIVE'),
    if(property_id IN (SELECT property_id FROM accepted_properties), NULL, 'UNKNOWN_PROPERTY')
])) AS reasons
FROM marked
