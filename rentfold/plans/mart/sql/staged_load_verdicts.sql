-- uses: checked_stage_rows, staged_load_precheck
WITH causes AS (
    SELECT load_id, unnest(broken) AS cause FROM checked_stage_rows
    UNION SELECT load_id, 'repeated_or_lost_keys' FROM staged_load_precheck WHERE row_count <> distinct_keys
    UNION SELECT load_id, 'incomplete' FROM staged_load_precheck WHERE distinct_keys <> expected_rows
    UNION SELECT load_id, 'rate_out_of_range' FROM staged_load_precheck WHERE bad_rate_rows > 0
)
SELECT load_id, row_count, string_agg(cause, ';' ORDER BY cause) AS refusal_causes
FROM staged_load_precheck LEFT JOIN causes USING (load_id)
GROUP BY load_id, row_count
