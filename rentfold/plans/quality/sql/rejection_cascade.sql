-- uses: judged_rows
WITH orphans AS (
    SELECT source, parent_id, count(*) AS rejected_rows, count(*) FILTER (len(reasons) = 1) AS sole_reason_rows
    FROM judged_rows
    WHERE list_has_any(reasons, ['UNKNOWN_PROPERTY', 'UNKNOWN_UNIT'])
    GROUP BY ALL
), parents AS (
    SELECT source, record_id, array_to_string(list_sort(list_distinct(flatten(list(reasons)))), ';') AS all_reasons
    FROM judged_rows
    WHERE source IN ('properties', 'units')
    GROUP BY ALL
)
SELECT o.source, parent_id,
       CASE WHEN parent_id = '' THEN 'blank' WHEN p.record_id IS NULL THEN 'absent' ELSE 'rejected' END AS cause,
       if(cause = 'rejected', all_reasons, NULL) AS parent_reasons, rejected_rows, sole_reason_rows
FROM orphans o
LEFT JOIN parents p ON p.record_id = o.parent_id AND p.source = if(o.source = 'units', 'properties', 'units')
