-- uses: raw_fields
WITH parsed AS (
    SELECT column_name, field, NULL AS number,
           try_cast(regexp_extract(field, '^\d{4}-\d\d?-\d\d?$') AS DATE) BETWEEN '1677-09-22' AND '2262-04-11' AS valid
    FROM raw_fields
    WHERE column_name IN ('start_date', 'end_date', 'opened_date', 'closed_date', 'reading_month')
    UNION ALL
    SELECT column_name, field,
           try_cast(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number,
           isfinite(number)
    FROM raw_fields
    WHERE column_name IN ('floor_area_sqm', 'monthly_rent_usd', 'response_hours', 'cost_usd', 'energy_kwh')
)
SELECT column_name, count(*) FILTER (field = '') AS empty_values, count(*) FILTER (valid) AS parsed_values,
       count(*) - empty_values - parsed_values AS failed_values,
       count(*) FILTER (valid AND number < 0) AS negative_values
FROM parsed
GROUP BY column_name
