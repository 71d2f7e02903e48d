-- Intensities are compared as products of whole cents, which is exact.
-- uses: period_facts
WITH totals AS (
    SELECT *, sum(energy_kwh) OVER (PARTITION BY month) AS all_energy,
           sum(floor_area_sqm) OVER (PARTITION BY month) AS all_area
    FROM period_facts
)
SELECT property_id, month, energy_kwh, energy_kwh / floor_area_sqm AS energy_intensity_kwh_sqm,
       all_energy / all_area AS portfolio_energy_intensity
FROM totals
WHERE sign(energy_kwh * all_area - all_energy * floor_area_sqm) * sign(floor_area_sqm) * sign(all_area) > 0
