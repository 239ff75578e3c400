SELECT
    arrival_year, arrival_month, c.country_name, count(*) AS visitor_count, mean_temp, stddev_temp
FROM dated_entries
JOIN country_codes AS c ON code = i94res
JOIN country_summary AS s ON rtrim(s.country_name, ' ') = rtrim(c.country_name, ' ')
GROUP BY arrival_year, arrival_month, i94res, c.country_name, country, mean_temp, stddev_temp
