-- Every raw meter reading: its original text as raw_<column>, its parsed values and its list of reasons.
-- uses: accepted_units
WITH texts AS (
    SELECT coalesce(COLUMNS(*), '') AS "raw_\0",
           regexp_replace(coalesce(COLUMNS(*), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\0"
    FROM raw_meter_readings
), marked AS (
    SELECT COLUMNS('^raw_'), reading_id, unit_id,
           row_number() OVER (PARTITION BY texts) > 1 AS is_copy,
           try_cast(regexp_extract(reading_month, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS read_on,
           try_cast(regexp_extract(energy_kwh, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS energy
    FROM texts
), parsed AS (
    SELECT * EXCLUDE (read_on, energy),
           if(read_on BETWEEN '1677-09-22' AND '2262-04-11', date_trunc('month', read_on)::DATE, NULL) AS month,
           if(isfinite(energy), energy, NULL) AS energy_kwh
    FROM marked
)
SELECT *, list_sort(list_distinct([
    if(is_copy, 'EXACT_DUPLICATE', NULL),
    if(NOT is_copy AND count_if(NOT is_copy) OVER (PARTITION BY reading_id) > 1, 'DUPLICATE_ID', NULL),
    if(NOT is_copy AND count_if(NOT is_copy) OVER (PARTITION BY unit_id, month) > 1, 'DUPLICATE_UNIT_MONTH', NULL),
    if(reading_id = '', 'MISSING_ID', NULL),
    if(unit_id IN (SELECT unit_id FROM accepted_units), NULL, 'UNKNOWN_UNIT'),
    if(month IS NULL, 'INVALID_READING_MONTH', NULL),
    if(month BETWEEN '2026-01-01' AND '2026-06-01', NULL, 'READING_OUT_OF_RANGE'),
    if(energy_kwh >= 0, NULL, 'INVALID_ENERGY_KWH')
])) AS reasons
FROM parsed
