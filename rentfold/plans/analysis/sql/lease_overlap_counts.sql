-- uses: overlapping_leases
SELECT a.lease_id, a.unit_id, count(*) AS overlapping_leases,
       min(greatest(a.start_date, b.start_date)) AS first_conflict_date
FROM overlapping_leases a JOIN overlapping_leases b USING (unit_id)
WHERE a.lease_id <> b.lease_id AND greatest(a.start_date, b.start_date) <= least(a.last_date, b.last_date)
GROUP BY ALL
