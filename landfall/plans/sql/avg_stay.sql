SELECT arrival_year, arrival_month, i94res, avg(stay) AS average_stay
FROM dated_entries
WHERE stay >= 0
GROUP BY ALL
