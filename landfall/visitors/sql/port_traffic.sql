WITH ports AS (
    SELECT
        p.code,
        trim(array_to_string(string_split(port_name, ',')[:-2], ','), ' ') AS town,
        s.code AS port_state
    FROM port_codes AS p
    LEFT JOIN state_codes AS s ON s.code = trim(string_split(port_name, ',')[-1], ' ')
    WHERE contains(port_name, ',')
)
SELECT
    arrival_year, arrival_month, i94port, town, port_state,
    count(*) AS entries,
    CASE WHEN port_state IS NOT NULL
        THEN count(*) FILTER (s.code <> '99' AND s.code <> port_state) END AS onward_entries
FROM dated_entries
LEFT JOIN ports AS p ON p.code = i94port
LEFT JOIN state_codes AS s ON s.code = i94addr
GROUP BY arrival_year, arrival_month, i94port, town, port_state
