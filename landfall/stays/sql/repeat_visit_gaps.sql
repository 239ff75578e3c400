SELECT
    insnum,
    (row_number() OVER visits)::INT AS visit_no,
    admnum,
    arrival_date,
    arrival_date - lag(arrival_date) OVER visits AS days_since_arrival,
    arrival_date - lag(departure_date) OVER visits AS days_away
FROM dated_entries
WHERE insnum IS NOT NULL
WINDOW visits AS (PARTITION BY insnum ORDER BY arrival_date, src_pos)
QUALIFY visit_no > 1
