SELECT property_id, (earlier.month + INTERVAL 1 MONTH)::DATE AS first_missing_month,
       (min(later.month) - INTERVAL 1 MONTH)::DATE AS last_missing_month,
       (date_diff('month', earlier.month, min(later.month)) - 1)::INTEGER AS missing_months
FROM fact_property_month earlier JOIN fact_property_month later USING (property_id)
WHERE later.month > earlier.month
GROUP BY property_id, earlier.month
HAVING missing_months > 0
