-- uses: reporting_months
FROM fact_property_month SEMI JOIN reporting_months USING (month)
