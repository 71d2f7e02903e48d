-- Every raw lease: its original text as raw_<column>, its parsed values and its list of reasons.
-- uses: accepted_units
WITH texts AS (
    SELECT coalesce(COLUMNS(*), '') AS "raw_\0",
           regexp_replace(coalesce(COLUMNS(*), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\0"
    FROM raw_leases
), marked AS (
    SELECT COLUMNS('^raw_'), lease_id, unit_id, end_date <> '' AS has_end,
           row_number() OVER (PARTITION BY texts) > 1 AS is_copy,
           try_cast(regexp_extract(COLUMNS(['start_date', 'end_date']), '^\d{4}-\d\d?-\d\d?$') AS DATE),
           try_cast(regexp_extract(monthly_rent_usd, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS rent
    FROM texts
), parsed AS (
    SELECT * EXCLUDE (start_date, end_date, rent),
           if(start_date BETWEEN '1677-09-22' AND '2262-04-11', start_date, NULL) AS start_date,
           if(end_date BETWEEN '1677-09-22' AND '2262-04-11', end_date, NULL) AS end_date,
           if(isfinite(rent), rent, NULL) AS monthly_rent_usd
    FROM marked
), checked AS (
    SELECT *, coalesce(end_date, DATE '9999-01-01') AS last_date, list_sort(list_distinct([
        if(is_copy, 'EXACT_DUPLICATE', NULL),
        if(NOT is_copy AND count_if(NOT is_copy) OVER (PARTITION BY lease_id) > 1, 'DUPLICATE_ID', NULL),
        if(lease_id = '', 'MISSING_ID', NULL),
        if(start_date IS NULL, 'INVALID_START_DATE', NULL),
        if(has_end AND end_date IS NULL, 'INVALID_END_DATE', NULL),
        if(start_date > end_date, 'LEASE_DATE_ORDER', NULL),
        if(monthly_rent_usd >= 0, NULL, 'INVALID_MONTHLY_RENT_USD'),
        if(unit_id IN (SELECT unit_id FROM accepted_units), NULL, 'UNKNOWN_UNIT')
    ])) AS reasons
    FROM parsed
)
SELECT * REPLACE (if(reasons = [] AND EXISTS (
    SELECT 1 FROM checked other
    WHERE other.reasons = [] AND other.unit_id = checked.unit_id AND other.lease_id <> checked.lease_id
      AND greatest(other.start_date, checked.start_date) <= least(other.last_date, checked.last_date)
), ['OVERLAPPING_LEASE'], reasons) AS reasons)
FROM checked
