-- uses: accepted_work_orders
SELECT work_order_id, unit_id, opened_date, closed_date, priority, response_hours, cost_usd, status,
       response_hours IS NULL AS missing_response, compliant AS sla_compliant
FROM accepted_work_orders
