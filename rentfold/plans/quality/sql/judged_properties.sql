-- Every raw property: its original text as raw_<column>, its trimmed values and its list of reasons.
WITH texts AS (
    SELECT coalesce(COLUMNS(*), '') AS "raw_\0",
           regexp_replace(coalesce(COLUMNS(*), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\0"
    FROM raw_properties
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY texts) > 1 AS is_copy FROM texts
)
SELECT *, list_sort(list_distinct([
    if(is_copy, 'EXACT_DUPLICATE', NULL),
    if(NOT is_copy AND count_if(NOT is_copy) OVER (PARTITION BY property_id) > 1, 'DUPLICATE_ID', NULL),
    if(property_id = '', 'MISSING_ID', NULL),
    if(property_name = '', 'MISSING_PROPERTY_NAME', NULL),
    if(city = '', 'MISSING_CITY', NULL)
])) AS reasons
FROM marked
