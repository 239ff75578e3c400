WITH bands AS (
    SELECT i94res, (floor(round(avg(temperature), 10) / 5) * 5)::INT AS band_from
    FROM home_readings
    GROUP BY i94res
)
SELECT
    arrival_year, arrival_month, band_from, i94visa,
    count(*) AS entries,
    avg(i94bir) FILTER (i94bir > 0) AS average_age,
    avg(stay) FILTER (stay >= 0) AS average_stay
FROM dated_entries
LEFT JOIN bands USING (i94res)
GROUP BY ALL
