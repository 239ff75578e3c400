SELECT i94port, week_start, week_start + 6 AS week_end, count(*) AS admissions
FROM (
    SELECT i94port, arrival_date - unnest(range(7))::INT AS week_start
    FROM (SELECT DISTINCT admnum, arrival_date, i94port FROM records)
    WHERE admnum <> 0 AND arrival_date IS NOT NULL AND i94port IS NOT NULL
)
GROUP BY i94port, week_start
