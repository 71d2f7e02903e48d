SELECT month::VARCHAR AS month, count(*) AS property_count, sum(energy_kwh)::DECIMAL(28, 2) AS total_energy_kwh
FROM fact_property_month
GROUP BY ALL
