-- uses: judged_leases
SELECT COLUMNS('^raw_(.*)') AS "\1", nullif(array_to_string(reasons, ';'), '') AS reason_code FROM judged_leases
