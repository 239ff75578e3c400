SELECT
    (floor(lat / 5) * 5)::INT AS cell_lat,
    (floor(lon / 5) * 5)::INT AS cell_lon,
    (year(date) // 10 * 10)::INT AS decade,
    count(*) AS readings,
    avg(temperature) AS mean_temp,
    sum(temperature / uncertainty ** 2) / sum(1 / uncertainty ** 2) AS weighted_temp
FROM readings
WHERE located AND date IS NOT NULL AND temperature IS NOT NULL AND uncertainty > 0
GROUP BY ALL
