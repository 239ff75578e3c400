SELECT
    rtrim(upper(country), ' ') AS country_name,
    month(date)::INT AS calendar_month,
    count(*) AS readings,
    count(DISTINCT year(date)) AS years,
    avg(temperature) AS mean_temp,
    stddev_pop(temperature) AS stddev_temp,
    min(temperature) AS min_temp,
    max(temperature) AS max_temp
FROM readings
WHERE country IS NOT NULL AND date IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
