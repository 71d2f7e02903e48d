SELECT load_id, count(*) AS row_count,
       count(DISTINCT (property_id, month)) FILTER (property_id IS NOT NULL AND month IS NOT NULL) AS distinct_keys,
       count(DISTINCT property_id) * count(DISTINCT month) AS expected_rows,
       count(*) FILTER (total_units > 0 AND occupied_units / total_units NOT BETWEEN 0 AND 1
           OR sla_eligible_orders > 0 AND sla_compliant_orders / sla_eligible_orders NOT BETWEEN 0 AND 1
       ) AS bad_rate_rows,
       row_count = distinct_keys AND row_count = expected_rows AND bad_rate_rows = 0 AS passed
FROM stage_property_month
GROUP BY load_id
