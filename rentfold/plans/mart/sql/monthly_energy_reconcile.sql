-- uses: mart_load
WITH curated AS (
    SELECT unnest(['before_load', 'after_load']) AS mart_state, month,
           sum(energy_kwh)::VARCHAR::DECIMAL(28, 2) AS curated_energy_kwh
    FROM property_month_kpis
    GROUP BY month
), facts AS (
    SELECT 'before_load' AS mart_state, property_id, month, energy_kwh FROM fact_property_month
    UNION ALL SELECT 'after_load', property_id, month, energy_kwh FROM mart_load
), mart AS (
    SELECT mart_state, month, sum(energy_kwh)::DECIMAL(28, 2) AS mart_energy_kwh,
           sum(energy_kwh) FILTER (property_id NOT IN (SELECT property_id FROM accepted_properties)) AS obsolete
    FROM facts SEMI JOIN reporting_months USING (month)
    GROUP BY ALL
)
SELECT mart_state, month, curated_energy_kwh, mart_energy_kwh,
       (curated_energy_kwh - mart_energy_kwh)::DECIMAL(28, 2) AS difference_kwh,
       (difference_kwh = 0) IS TRUE AS matches, coalesce(obsolete, 0)::DECIMAL(28, 2) AS obsolete_energy_kwh
FROM curated FULL JOIN mart USING (mart_state, month)
