-- uses: judged_rows, accepted_work_orders
SELECT source, reason, count(*) AS row_count FROM (SELECT source, unnest(reasons) AS reason FROM judged_rows)
GROUP BY ALL
UNION ALL
SELECT 'work_orders', 'MISSING_RESPONSE_RETAINED', count(*) FROM accepted_work_orders WHERE response_hours IS NULL
