-- uses: property_month_kpis
SELECT property_id, month, total_units, occupied_units, occupied_units / total_units AS occupancy_rate
FROM property_month_kpis
WHERE total_units > 0
QUALIFY row_number() OVER (ORDER BY occupied_units / total_units DESC, property_id, month) <= 5
