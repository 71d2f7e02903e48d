-- uses: judged_leases
SELECT lease_id, start_date, end_date, last_date, monthly_rent_usd, accepted_units.*
FROM judged_leases JOIN accepted_units USING (unit_id)
WHERE reasons = []
