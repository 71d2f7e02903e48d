-- uses: accepted_work_orders, reporting_months
WITH waiting AS (
    SELECT p.property_id, p.month, priority, last_day(p.month) - opened_date AS age
    FROM (FROM accepted_properties, reporting_months) p
    LEFT JOIN accepted_work_orders o ON o.property_id = p.property_id AND opened_date <= last_day(p.month)
        AND coalesce(closed_date, DATE '9999-01-01') > last_day(p.month)
)
SELECT property_id, month, count(age) AS backlog_orders, count(*) FILTER (priority = 'CRITICAL') AS critical_orders,
       count(*) FILTER (age > 30) AS over_30_days, count(*) FILTER (age > 90) AS over_90_days,
       max(age)::INTEGER AS oldest_age_days
FROM waiting
GROUP BY ALL
