-- uses: property_month_kpis
SELECT month::VARCHAR AS month, count(*) AS property_count,
       sum(energy_kwh)::VARCHAR::DECIMAL(28, 2) AS total_energy_kwh
FROM property_month_kpis
GROUP BY ALL
