SELECT 'dim_property' AS object_name, count(*) AS row_count FROM dim_property
UNION ALL SELECT 'dim_month', count(*) FROM dim_month
UNION ALL SELECT 'fact_property_month', count(*) FROM fact_property_month
UNION ALL SELECT 'portfolio_dashboard', count(DISTINCT month) FROM fact_property_month
