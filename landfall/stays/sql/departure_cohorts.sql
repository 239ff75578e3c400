SELECT
    arrival_year, arrival_month, i94visa, months_later,
    count(*) AS cohort_size,
    count(*) FILTER (leaves_after = months_later) AS departures,
    count(*) FILTER (leaves_after IS NULL OR leaves_after > months_later) AS remaining
FROM (
    SELECT
        *,
        date_diff('month', arrival_date, departure_date) AS leaves_after,
        unnest(range(13))::INT AS months_later
    FROM dated_entries
    WHERE coalesce(stay, 0) >= 0
)
GROUP BY ALL
