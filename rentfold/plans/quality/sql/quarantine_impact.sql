-- uses: judged_rows
SELECT property_id, source,
       count(*) FILTER (reasons = []) AS accepted_rows, count(*) FILTER (reasons <> []) AS quarantined_rows,
       coalesce(sum(amount) FILTER (reasons = []), 0) AS accepted_amount,
       coalesce(sum(amount) FILTER (reasons <> [] AND amount > 0), 0) AS withheld_amount,
       withheld_amount / nullif(accepted_amount + withheld_amount, 0) AS withheld_share
FROM judged_rows JOIN accepted_units ON parent_id = unit_id
WHERE source <> 'units' AND 'EXACT_DUPLICATE' NOT IN reasons
GROUP BY property_id, source
