WITH lines AS (
    SELECT
        *,
        line_pos > min(line_pos) OVER (PARTITION BY file_name) AS is_data,
        line_text SIMILAR TO '[^,]*(,(-?[0-9]+(\.[0-9]+)?)?){2}(,[^,]*){4}' AS well_formed,
        TRY_CAST(split_part(line_text, ',', 2) AS DOUBLE) AS temperature
    FROM temperature_lines
)
SELECT
    file_name,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND NOT well_formed) AS malformed_lines,
    min(line_pos) FILTER (is_data AND NOT well_formed) AS first_bad_pos,
    if(malformed_lines = 0, data_lines, 0) AS loaded_rows,
    if(malformed_lines = 0, avg(temperature) FILTER (is_data), NULL) AS mean_temp
FROM lines
GROUP BY file_name
