SELECT arrival_year, arrival_month, entry_channel, gender, avg(i94bir) AS average_age
FROM dated_entries
LEFT JOIN entry_channel_codes ON code = i94mode
WHERE i94bir > 0 AND i94mode IS NOT NULL
GROUP BY arrival_year, arrival_month, i94mode, entry_channel, gender
