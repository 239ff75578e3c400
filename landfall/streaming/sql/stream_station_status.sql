WITH used AS (
    SELECT line_pos, string_split(line_text, ',') AS field, TRY_CAST(field[1] AS DATE) AS date
    FROM temperature_lines
    WHERE line_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2},-?[0-9]+(\.[0-9]+)?,[^,]*(,[^,]+){4}'
)
SELECT
    field[4] AS city,
    field[5] AS country,
    field[6] AS latitude,
    field[7] AS longitude,
    max(date) AS latest_date,
    first(field[2] ORDER BY date DESC, line_pos DESC)::DOUBLE AS latest_temp,
    count(*) AS used_lines
FROM used
WHERE date >= DATE '0001-01-01'
GROUP BY ALL
