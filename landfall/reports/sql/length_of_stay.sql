SELECT arrival_year, arrival_month, country_name, (sum(stay) // count(*))::BIGINT AS average_stay
FROM dated_entries
LEFT JOIN country_codes ON code = i94res
WHERE stay >= 0
GROUP BY arrival_year, arrival_month, i94res, country_name
