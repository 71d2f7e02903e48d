-- uses: judged_work_orders
SELECT work_order_id, opened_date, closed_date, priority, response_hours, cost_usd, status, accepted_units.*,
       date_trunc('month', opened_date)::DATE AS month,
       status = 'RESOLVED' AS resolved,
       MAP {'CRITICAL': 4, 'HIGH': 12, 'MEDIUM': 48, 'LOW': 72}[priority] AS limit_hours,
       (resolved AND response_hours <= limit_hours) IS TRUE AS compliant
FROM judged_work_orders JOIN accepted_units USING (unit_id)
WHERE reasons = []
