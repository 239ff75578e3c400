SELECT arrival_year, arrival_month, i94addr, i94visa, count(*) AS count
FROM dated_entries
WHERE i94visa IS NOT NULL
GROUP BY ALL
