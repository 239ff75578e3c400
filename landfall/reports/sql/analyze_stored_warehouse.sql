SELECT
    lower(strftime(month, '%b%Y')) || '_home_climate_by_state' AS report,
    i94addr,
    state_name,
    CASE gender
        WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
        WHEN 'X' THEN 'Other; as stated' WHEN 'U' THEN 'Unknown'
    END AS gender_name,
    count(*) AS entries,
    count(home) AS with_climate,
    avg(home) AS home_temp
FROM sound_entries
JOIN state_codes ON code = i94addr
LEFT JOIN (
    SELECT code AS i94res, avg(mean_temp) AS home
    FROM country_codes AS c
    JOIN country_summary AS s ON rtrim(s.country_name, ' ') = rtrim(c.country_name, ' ')
    GROUP BY code
) USING (i94res)
GROUP BY month, i94addr, state_name, gender
