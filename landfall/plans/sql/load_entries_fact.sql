SELECT
    arrival_year,
    arrival_month,
    day(arrival_date) AS arrival_day,
    count(*) AS entries,
    min(admnum) AS lowest_admnum,
    max(admnum) AS highest_admnum,
    count(*) FILTER (departure_date IS NULL) AS without_departure,
    sum(if(stay >= 0, stay, 0))::BIGINT AS stay_days
FROM sound_entries
GROUP BY ALL
