-- uses: checked_stage_rows
WITH tested AS (
    SELECT load_id, broken, unnest([
        'primary_key', 'property_fk', 'not_null', 'month', 'total_units', 'occupied_units', 'earned_monthly_rent_usd',
        'resolved_orders', 'sla_eligible_orders', 'sla_compliant_orders', 'sla_noncompliant_orders',
        'missing_response_orders', 'open_orders', 'energy_kwh', 'floor_area_sqm'
    ]) AS constraint_name
    FROM checked_stage_rows
)
SELECT load_id, constraint_name,
       CASE constraint_name WHEN 'primary_key' THEN 'PRIMARY KEY' WHEN 'property_fk' THEN 'FOREIGN KEY'
            ELSE 'CHECK' END AS constraint_type,
       count(*) FILTER (constraint_name IN broken) AS violations
FROM tested
GROUP BY ALL
