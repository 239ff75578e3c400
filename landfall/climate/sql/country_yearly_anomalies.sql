WITH station_years AS (
    SELECT station, year(month)::INT AS year, avg(temperature - normal) AS anomaly
    FROM station_months
    GROUP BY ALL
),
country_years AS (
    SELECT station.country, year, count(*) AS stations, avg(anomaly) AS anomaly
    FROM station_years
    GROUP BY ALL
)
SELECT
    *, avg(anomaly) OVER (PARTITION BY country ORDER BY year RANGE 9 PRECEDING) AS ten_year_anomaly
FROM country_years
