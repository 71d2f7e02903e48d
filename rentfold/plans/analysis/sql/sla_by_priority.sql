-- uses: accepted_work_orders
SELECT property_id, month, priority, count(*) FILTER (NOT resolved) AS open_orders,
       count(*) FILTER (resolved) AS resolved_orders, count(*) FILTER (compliant) AS compliant_orders,
       count(*) FILTER (resolved AND response_hours IS NULL) AS missing_response_orders,
       avg(compliant::INTEGER) FILTER (resolved) AS sla_compliance_rate,
       avg(compliant::INTEGER) FILTER (resolved AND response_hours IS NOT NULL) AS rate_without_missing,
       avg(closed_date - opened_date) FILTER (resolved) AS mean_days_to_close, sum(cost_usd) AS cost_usd
FROM accepted_work_orders
GROUP BY ALL
