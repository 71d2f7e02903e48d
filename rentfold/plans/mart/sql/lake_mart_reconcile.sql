-- uses: mart_load, applied_stage_rows
WITH mart AS (
    FROM (FROM applied_stage_rows UNION ALL BY NAME FROM mart_load)
    QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY last_load_id DESC NULLS LAST) = 1
), months AS (
    SELECT month::VARCHAR AS month, count(l.total_units) AS lake_rows, count(m.total_units) AS mart_rows,
           sum(l.energy_kwh)::VARCHAR::DECIMAL(28, 2) AS lake_energy_kwh,
           sum(m.energy_kwh)::DECIMAL(28, 2) AS mart_energy_kwh,
           (lake_energy_kwh - mart_energy_kwh)::DECIMAL(28, 2) AS difference_kwh,
           count(*) FILTER (l.total_units IS NULL OR m.total_units IS NULL) AS unmatched_properties,
           count(*) FILTER (l.energy_kwh::VARCHAR::DECIMAL(28, 2) <> m.energy_kwh) AS stale_properties
    FROM property_month_kpis l FULL JOIN mart m USING (property_id, month)
    GROUP BY 1
)
SELECT *, CASE WHEN lake_rows = 0 THEN 'not_in_lake' WHEN mart_rows = 0 THEN 'not_in_mart'
               WHEN difference_kwh = 0 AND unmatched_properties = 0 AND stale_properties = 0 THEN 'match'
               ELSE 'differs' END AS status
FROM months
