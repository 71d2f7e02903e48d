WITH deliveries AS (
    SELECT delivery_id, max(uploaded_at) AS uploaded_at, list(content ORDER BY filename) AS contents
    FROM extract_files
    WHERE filename IN ('properties.csv', 'units.csv', 'leases.csv', 'work_orders.csv', 'meter_readings.csv')
    GROUP BY delivery_id
    HAVING count(*) = 5
)
SELECT delivery_id, uploaded_at, first_value(delivery_id) OVER same AS original_delivery_id,
       first_value(uploaded_at) OVER same AS original_uploaded_at
FROM deliveries
WINDOW same AS (PARTITION BY contents ORDER BY uploaded_at, delivery_id)
QUALIFY row_number() OVER same > 1
