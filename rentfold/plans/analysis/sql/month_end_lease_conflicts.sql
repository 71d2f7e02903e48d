-- uses: judged_leases, reporting_months
SELECT unit_id, month, property_id, count(*) AS lease_count, sum(monthly_rent_usd) AS claimed_rent_usd
FROM judged_leases
JOIN accepted_units USING (unit_id)
JOIN reporting_months ON last_day(month) BETWEEN start_date AND last_date
WHERE is_active AND reasons IN ([], ['OVERLAPPING_LEASE'])
GROUP BY ALL
HAVING count(*) > 1
