-- uses: judged_rows, source_profile
SELECT source, count(*) AS input_rows, count(*) FILTER (reasons = []) AS accepted_rows,
       count(*) FILTER (reasons <> []) AS quarantined_rows,
       count(*) FILTER ('EXACT_DUPLICATE' IN reasons) AS exact_duplicates,
       (SELECT max(duplicate_identifiers) FROM source_profile p WHERE p.source = r.source) AS duplicate_identifiers
FROM judged_rows r
GROUP BY source
