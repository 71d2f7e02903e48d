-- uses: accepted_leases, reporting_months
WITH unit_months AS (
    SELECT property_id, unit_id, month
    FROM accepted_properties LEFT JOIN (FROM accepted_units WHERE is_active) USING (property_id), reporting_months
)
SELECT u.property_id, month, coalesce(sum(o.monthly_rent_usd), 0) AS opening_rent_usd,
       coalesce(sum(c.monthly_rent_usd) FILTER (c.lease_id IS DISTINCT FROM o.lease_id), 0) AS started_rent_usd,
       coalesce(sum(o.monthly_rent_usd) FILTER (c.lease_id IS DISTINCT FROM o.lease_id), 0) AS ended_rent_usd,
       coalesce(sum(c.monthly_rent_usd), 0) AS closing_rent_usd,
       count(c.lease_id) FILTER (o.lease_id IS NULL) AS move_ins,
       count(o.lease_id) FILTER (c.lease_id IS NULL) AS move_outs,
       count(*) FILTER (o.lease_id <> c.lease_id) AS relets
FROM unit_months u
LEFT JOIN accepted_leases o ON o.unit_id = u.unit_id AND month - 1 BETWEEN o.start_date AND o.last_date
LEFT JOIN accepted_leases c ON c.unit_id = u.unit_id AND last_day(month) BETWEEN c.start_date AND c.last_date
GROUP BY ALL
