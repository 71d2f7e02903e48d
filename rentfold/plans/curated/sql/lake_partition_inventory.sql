-- uses: reporting_months
WITH files AS (
    SELECT bucket_name, size_bytes, string_split(object_key, '/') AS parts
    FROM stored_objects
    WHERE starts_with(object_key, 'curated/property_month_kpis/') AND ends_with(object_key, '.parquet')
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_key ORDER BY last_modified DESC, version_id DESC NULLS LAST
    ) = 1
), found AS (
    SELECT bucket_name, if(len(parts) > 3 AND starts_with(parts[3], 'month='), parts[3][7:], '') AS partition_value,
           count(*) AS files, sum(size_bytes)::BIGINT AS bytes
    FROM files
    GROUP BY ALL
), wanted AS (
    SELECT DISTINCT bucket_name, month::VARCHAR AS partition_value, true AS expected FROM files, reporting_months
)
SELECT bucket_name, partition_value, coalesce(files, 0) AS file_count, coalesce(bytes, 0) AS total_bytes,
       CASE WHEN files IS NULL THEN 'missing' WHEN expected THEN 'ok'
            WHEN partition_value = '' THEN 'no_month' ELSE 'unexpected' END AS status
FROM found FULL JOIN wanted USING (bucket_name, partition_value)
