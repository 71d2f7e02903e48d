-- uses: accepted_leases, reporting_months
WITH days AS (
    SELECT month, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day FROM reporting_months
), unit_days AS (
    SELECT property_id, unit_id, month, day
    FROM accepted_properties LEFT JOIN (FROM accepted_units WHERE is_active) USING (property_id), days
)
SELECT u.property_id, month, count(u.unit_id) AS available_unit_days, count(lease_id) AS occupied_unit_days,
       occupied_unit_days / nullif(available_unit_days, 0) AS daily_occupancy_rate,
       coalesce(sum(monthly_rent_usd), 0) / day(last_day(month)) AS prorated_rent_usd,
       coalesce(sum(monthly_rent_usd) FILTER (day = last_day(month)), 0) AS month_end_rent_usd
FROM unit_days u LEFT JOIN accepted_leases l ON l.unit_id = u.unit_id AND day BETWEEN start_date AND last_date
GROUP BY u.property_id, month
