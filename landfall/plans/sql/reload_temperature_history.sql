SELECT
    nullif(dt, '') AS dt,
    averagetemperature,
    averagetemperatureuncertainty,
    nullif(city, '') AS city,
    nullif(country, '') AS country,
    nullif(latitude, '') AS latitude,
    nullif(longitude, '') AS longitude
FROM city_temperatures
