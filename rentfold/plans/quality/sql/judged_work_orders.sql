-- Every raw work order: its original text as raw_<column>, its parsed values and its list of reasons.
-- uses: accepted_units
WITH texts AS (
    SELECT coalesce(COLUMNS(*), '') AS "raw_\0",
           regexp_replace(coalesce(COLUMNS(*), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\0"
    FROM raw_work_orders
), marked AS (
    SELECT COLUMNS('^raw_'), work_order_id, unit_id, priority, status,
           closed_date <> '' AS has_closed_date, response_hours <> '' AS has_response,
           row_number() OVER (PARTITION BY texts) > 1 AS is_copy,
           try_cast(regexp_extract(COLUMNS(['opened_date', 'closed_date']), '^\d{4}-\d\d?-\d\d?$') AS DATE),
           try_cast(regexp_extract(COLUMNS(['response_hours', 'cost_usd']), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                    AS DOUBLE)
    FROM texts
), parsed AS (
    SELECT * REPLACE (
        if(opened_date BETWEEN '1677-09-22' AND '2262-04-11', opened_date, NULL) AS opened_date,
        if(closed_date BETWEEN '1677-09-22' AND '2262-04-11', closed_date, NULL) AS closed_date,
        if(isfinite(response_hours), response_hours, NULL) AS response_hours,
        if(isfinite(cost_usd), cost_usd, NULL) AS cost_usd
    )
    FROM marked
)
SELECT *, list_sort(list_distinct([
    if(is_copy, 'EXACT_DUPLICATE', NULL),
    if(NOT is_copy AND count_if(NOT is_copy) OVER (PARTITION BY work_order_id) > 1, 'DUPLICATE_ID', NULL),
    if(work_order_id = '', 'MISSING_ID', NULL),
    if(unit_id IN (SELECT unit_id FROM accepted_units), NULL, 'UNKNOWN_UNIT'),
    if(opened_date IS NULL, 'INVALID_OPENED_DATE', NULL),
    if(has_closed_date AND closed_date IS NULL, 'INVALID_CLOSED_DATE', NULL),
    if(opened_date > closed_date, 'WORK_ORDER_DATE_ORDER', NULL),
    if(cost_usd >= 0, NULL, 'INVALID_COST_USD'),
    if(NOT has_response OR response_hours >= 0, NULL, 'INVALID_RESPONSE_HOURS'),
    if(priority IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'), NULL, 'INVALID_PRIORITY'),
    if(status IN ('OPEN', 'RESOLVED'), NULL, 'INVALID_STATUS'),
    if(status = 'RESOLVED' AND closed_date IS NULL, 'MISSING_CLOSED_DATE', NULL),
    if(status = 'OPEN' AND closed_date IS NOT NULL, 'OPEN_WITH_CLOSED_DATE', NULL)
])) AS reasons
FROM parsed
