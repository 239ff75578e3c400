WITH complete_years AS (
    SELECT station, year(month)::INT AS year, avg(temperature) AS temperature
    FROM station_months
    GROUP BY ALL
    HAVING count(*) = 12
)
SELECT
    unnest(station),
    count(*) AS years,
    min(year) AS first_year,
    max(year) AS last_year,
    10 * regr_slope(temperature, year) AS degrees_per_decade,
    avg(temperature) AS mean_temp
FROM complete_years
GROUP BY station
HAVING count(*) >= 5
