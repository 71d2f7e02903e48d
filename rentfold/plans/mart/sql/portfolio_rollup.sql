SELECT ['city_quarter', 'city', 'quarter', 'total'][grouping(city, quarter_start) + 1] AS grain, city, quarter_start,
       count(DISTINCT property_id) AS property_count,
       sum(earned_monthly_rent_usd)::DECIMAL(28, 2) AS earned_monthly_rent_usd,
       sum(energy_kwh)::DECIMAL(28, 2) AS energy_kwh,
       sum(occupied_units) / nullif(sum(total_units), 0) AS occupancy_rate,
       sum(sla_compliant_orders) / nullif(sum(sla_eligible_orders), 0) AS sla_compliance_rate,
       sum(energy_kwh) / nullif(sum(floor_area_sqm), 0) AS energy_intensity_kwh_sqm
FROM (SELECT *, date_trunc('quarter', month)::DATE AS quarter_start FROM fact_property_month)
JOIN dim_property USING (property_id)
GROUP BY CUBE (city, quarter_start)
HAVING count(*) > 0
