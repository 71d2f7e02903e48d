-- A group starts on a day that no earlier lease of the unit reaches.
-- uses: overlapping_leases
WITH group_starts AS (
    SELECT DISTINCT unit_id, start_date AS group_start
    FROM overlapping_leases a
    WHERE NOT EXISTS (
        FROM overlapping_leases b
        WHERE b.unit_id = a.unit_id AND b.start_date < a.start_date AND b.last_date >= a.start_date
    )
)
SELECT lease_id, l.unit_id, min(lease_id) OVER members AS group_id, count(*) OVER members AS group_size, group_start,
       if(bool_or(end_date IS NULL) OVER members, NULL, max(end_date) OVER members) AS group_end
FROM overlapping_leases l ASOF JOIN group_starts g ON l.unit_id = g.unit_id AND l.start_date >= g.group_start
WINDOW members AS (PARTITION BY l.unit_id, group_start)
