-- uses: period_facts
WITH totals AS (SELECT property_id, sum(COLUMNS('_orders$'))::BIGINT FROM period_facts GROUP BY ALL)
SELECT property_id, resolved_orders, sla_eligible_orders AS eligible_resolved_orders,
       sla_compliant_orders AS compliant_orders, sla_noncompliant_orders AS noncompliant_orders,
       open_orders AS excluded_unresolved_orders, missing_response_orders AS included_missing_response_orders,
       0::BIGINT AS excluded_missing_response_orders,
       compliant_orders / nullif(eligible_resolved_orders, 0) AS sla_compliance_rate
FROM totals
