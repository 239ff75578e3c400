SELECT arrival_year, arrival_month, state_name, trip_reason, count(*) AS count
FROM dated_entries
LEFT JOIN state_codes AS s ON s.code = i94addr
LEFT JOIN trip_reason_codes AS t ON t.code = i94visa
WHERE i94visa IS NOT NULL
GROUP BY arrival_year, arrival_month, i94addr, state_name, i94visa, trip_reason
