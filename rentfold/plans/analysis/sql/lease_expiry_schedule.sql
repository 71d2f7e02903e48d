-- uses: accepted_leases
WITH quarters AS (
    SELECT property_id, coalesce(year(end_date) || '-Q' || quarter(end_date), 'open') AS expiry_quarter,
           count(*) AS lease_count, sum(floor_area_sqm) AS leased_area_sqm, sum(monthly_rent_usd) AS monthly_rent_usd,
           max(last_date) AS last_date
    FROM accepted_leases
    WHERE is_active AND DATE '2026-06-30' BETWEEN start_date AND last_date
    GROUP BY ALL
)
SELECT * EXCLUDE (last_date),
       sum(monthly_rent_usd) OVER (PARTITION BY property_id ORDER BY last_date)
           / nullif(sum(monthly_rent_usd) OVER (PARTITION BY property_id), 0) AS cumulative_rent_share
FROM quarters
