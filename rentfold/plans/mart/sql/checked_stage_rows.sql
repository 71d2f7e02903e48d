-- Staged rows with rounded amounts, and the list of constraints that each breaks.
WITH rounded AS (
    SELECT *, try_cast(COLUMNS('_(usd|kwh|sqm)$')::VARCHAR AS DECIMAL(18, 2)) AS "rounded_\1"
    FROM stage_property_month
)
SELECT * EXCLUDE (rounded_usd, rounded_kwh, rounded_sqm)
    REPLACE (rounded_usd AS earned_monthly_rent_usd, rounded_kwh AS energy_kwh, rounded_sqm AS floor_area_sqm),
    list_distinct([
        if(count(property_id || month) OVER (PARTITION BY load_id, property_id, month) > 1, 'primary_key', NULL),
        if(property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM dim_property), 'property_fk', NULL),
        if(property_id IS NULL OR month IS NULL OR total_units IS NULL OR occupied_units IS NULL
           OR earned_monthly_rent_usd IS NULL OR resolved_orders IS NULL OR sla_eligible_orders IS NULL
           OR sla_compliant_orders IS NULL OR sla_noncompliant_orders IS NULL OR missing_response_orders IS NULL
           OR open_orders IS NULL OR energy_kwh IS NULL, 'not_null', NULL),
        if(day(month) > 1, 'month', NULL),
        if(total_units < 0 OR total_units > 2147483647, 'total_units', NULL),
        if(resolved_orders < 0 OR resolved_orders > 2147483647, 'resolved_orders', NULL),
        if(open_orders < 0 OR open_orders > 2147483647, 'open_orders', NULL),
        if(earned_monthly_rent_usd IS NULL OR rounded_usd >= 0, NULL, 'earned_monthly_rent_usd'),
        if(energy_kwh IS NULL OR rounded_kwh >= 0, NULL, 'energy_kwh'),
        if(floor_area_sqm IS NULL OR rounded_sqm >= 0, NULL, 'floor_area_sqm'),
        if(occupied_units < 0 AND total_units IS NOT NULL OR occupied_units > total_units, 'occupied_units', NULL),
        if(sla_eligible_orders <> resolved_orders, 'sla_eligible_orders', NULL),
        if(sla_compliant_orders < 0 AND sla_eligible_orders IS NOT NULL OR sla_compliant_orders > sla_eligible_orders,
           'sla_compliant_orders', NULL),
        if(sla_noncompliant_orders::HUGEINT + sla_compliant_orders <> resolved_orders, 'sla_noncompliant_orders', NULL),
        if(missing_response_orders < 0 AND sla_noncompliant_orders IS NOT NULL
           OR missing_response_orders > sla_noncompliant_orders, 'missing_response_orders', NULL)
    ]) AS broken
FROM rounded
