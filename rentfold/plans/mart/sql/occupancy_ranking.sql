-- uses: period_facts
WITH averages AS (
    SELECT property_id, avg(occupied_units / nullif(total_units, 0)) AS average_monthly_occupancy,
           sum(occupied_units)::BIGINT AS occupied_unit_months, sum(total_units)::BIGINT AS available_unit_months,
           count(*) FILTER (total_units <> 0) AS months_with_defined_rate
    FROM period_facts
    GROUP BY ALL
)
SELECT property_id, property_name,
       dense_rank() OVER (ORDER BY round(average_monthly_occupancy, 9) DESC NULLS LAST) AS occupancy_rank,
       averages.* EXCLUDE (property_id)
FROM averages JOIN dim_property USING (property_id)
