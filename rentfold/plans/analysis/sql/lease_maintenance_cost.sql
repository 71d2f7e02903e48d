-- uses: accepted_leases, accepted_work_orders, reporting_months
WITH leases AS (
    SELECT *, monthly_rent_usd * (
        SELECT count(*) FROM reporting_months WHERE last_day(month) BETWEEN start_date AND last_date
    ) AS earned_rent_usd
    FROM accepted_leases
    WHERE is_active AND start_date <= '2026-06-30' AND last_date >= '2026-01-01'
)
SELECT lease_id, l.unit_id, l.property_id, earned_rent_usd, count(work_order_id) AS order_count,
       coalesce(sum(cost_usd), 0) AS maintenance_cost_usd,
       maintenance_cost_usd / nullif(earned_rent_usd, 0) AS cost_to_rent
FROM leases l
LEFT JOIN (FROM accepted_work_orders SEMI JOIN reporting_months USING (month)) o
    ON o.unit_id = l.unit_id AND opened_date BETWEEN start_date AND last_date
GROUP BY lease_id, l.unit_id, l.property_id, earned_rent_usd
