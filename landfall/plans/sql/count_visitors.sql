SELECT arrival_year, arrival_month, i94res, count(*) AS visitor_count
FROM dated_entries
GROUP BY ALL
