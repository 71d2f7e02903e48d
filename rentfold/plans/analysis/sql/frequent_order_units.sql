-- uses: raw_fields
SELECT field AS unit_id, count(*) AS approx_orders, (sum(count(*)) OVER ())::BIGINT AS total_orders
FROM raw_fields
WHERE source = 'work_orders' AND column_name = 'unit_id' AND field <> ''
GROUP BY field
QUALIFY approx_orders * 1000 >= total_orders
