WITH counts AS (
    SELECT i94res, arrival_date, count(*) AS entries
    FROM dated_entries
    WHERE i94res IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT c.i94res, c.arrival_date, c.entries, coalesce(b.entries, 0) AS earlier
    FROM (SELECT *, arrival_date - unnest(range(1, 29))::INT AS day FROM counts) AS c
    LEFT JOIN counts AS b ON b.i94res = c.i94res AND b.arrival_date = c.day
    WHERE c.arrival_date >= (SELECT min(arrival_date) + 28 FROM counts)
)
SELECT
    i94res, arrival_date, entries,
    avg(earlier) AS baseline_mean,
    stddev_pop(earlier) AS baseline_stddev,
    if(min(earlier) < max(earlier), (entries - baseline_mean) / baseline_stddev, NULL) AS score
FROM baselines
GROUP BY i94res, arrival_date, entries
