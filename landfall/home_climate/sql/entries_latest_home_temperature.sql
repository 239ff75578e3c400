WITH means AS (
    SELECT i94res, month, avg(temperature) AS home_temp
    FROM home_readings
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT
    extract_file,
    admnum,
    m.month AS reading_month,
    home_temp,
    date_diff('month', m.month, e.month)::INT AS months_old
FROM entries AS e
ASOF LEFT JOIN means AS m ON m.i94res = e.i94res AND e.month > m.month
