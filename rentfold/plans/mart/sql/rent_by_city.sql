-- uses: period_facts
SELECT month, city, sum(earned_monthly_rent_usd)::DECIMAL(28, 2) AS earned_monthly_rent_usd
FROM period_facts JOIN dim_property USING (property_id)
GROUP BY ALL
