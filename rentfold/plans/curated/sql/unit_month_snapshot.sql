-- uses: accepted_leases, reporting_months
SELECT u.unit_id, month, u.property_id, last_day(month) AS month_end, lease_id,
       (lease_id IS NOT NULL)::INTEGER AS occupied, coalesce(monthly_rent_usd, 0) AS monthly_rent_usd
FROM (FROM accepted_units, reporting_months WHERE is_active) u
LEFT JOIN accepted_leases l ON l.unit_id = u.unit_id AND last_day(month) BETWEEN start_date AND last_date
