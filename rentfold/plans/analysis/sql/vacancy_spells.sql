-- uses: accepted_leases
WITH unit_days AS (
    SELECT unit_id, property_id,
           unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM accepted_units
    WHERE is_active
), vacant AS (
    SELECT *, day - (row_number() OVER (PARTITION BY unit_id ORDER BY day))::INTEGER AS spell
    FROM unit_days u
    WHERE NOT EXISTS (FROM accepted_leases l WHERE l.unit_id = u.unit_id AND day BETWEEN start_date AND last_date)
), spells AS (
    SELECT unit_id, min(day) AS spell_start, max(day) AS spell_end, count(*)::INTEGER AS vacant_days, property_id
    FROM vacant
    GROUP BY unit_id, property_id, spell
)
SELECT *,
       (SELECT max_by(lease_id, end_date) FROM accepted_leases l WHERE l.unit_id = s.unit_id AND end_date < spell_start)
           AS previous_lease_id,
       (SELECT min_by(lease_id, start_date) FROM accepted_leases l
        WHERE l.unit_id = s.unit_id AND start_date > spell_end) AS next_lease_id
FROM spells s
