SELECT arrival_year, arrival_month, i94mode, gender, avg(i94bir) AS average_age
FROM dated_entries
WHERE i94bir > 0 AND i94mode IS NOT NULL
GROUP BY ALL
