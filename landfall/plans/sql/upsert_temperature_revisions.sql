WITH data_lines AS (
    SELECT line_pos, line_text, string_split(line_text, ',') AS field
    FROM temperature_lines
    QUALIFY line_pos > min(line_pos) OVER (PARTITION BY file_name)
),
winners AS (
    SELECT
        field[1] AS dt,
        TRY_CAST(field[2] AS DOUBLE) AS averagetemperature,
        TRY_CAST(field[3] AS DOUBLE) AS averagetemperatureuncertainty,
        field[4] AS city,
        field[5] AS country,
        field[6] AS latitude,
        field[7] AS longitude
    FROM data_lines
    WHERE line_text SIMILAR TO '[^,]+(,(-?[0-9]+(\.[0-9]+)?)?){2}(,[^,]+){4}'
    QUALIFY line_pos = max(line_pos) OVER (PARTITION BY field[1], field[4:])
)
SELECT *, true AS from_file FROM winners
UNION ALL BY NAME
SELECT *, false AS from_file
FROM city_temperatures
ANTI JOIN winners USING (dt, city, country, latitude, longitude)
