-- uses: accepted_leases
WITH months AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
), unit_months AS (
    SELECT property_id, unit_id, month
    FROM accepted_properties LEFT JOIN (FROM accepted_units WHERE is_active) USING (property_id), months
)
SELECT u.property_id, month, count(u.unit_id) AS total_units, count(lease_id) AS occupied_units,
       coalesce(sum(monthly_rent_usd), 0) AS earned_monthly_rent_usd,
       occupied_units / nullif(total_units, 0) AS occupancy_rate
FROM unit_months u
LEFT JOIN accepted_leases l ON l.unit_id = u.unit_id AND last_day(month) BETWEEN start_date AND last_date
GROUP BY u.property_id, month
