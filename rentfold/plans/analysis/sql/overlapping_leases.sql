-- uses: judged_leases
SELECT lease_id, unit_id, start_date, end_date, last_date FROM judged_leases WHERE reasons = ['OVERLAPPING_LEASE']
