-- uses: accepted_work_orders
SELECT property_id, month, count(*) FILTER (NOT resolved) AS open_orders, count(*) FILTER (resolved) AS resolved_orders,
       count(*) FILTER (compliant) AS sla_compliant_orders,
       count(*) FILTER (resolved AND response_hours IS NULL) AS missing_response_orders,
       sla_compliant_orders / nullif(resolved_orders, 0) AS sla_compliance_rate
FROM accepted_work_orders
GROUP BY property_id, month
