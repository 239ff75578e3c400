WITH normals AS (
    SELECT i94res, month(month) AS arrival_month, round(avg(temperature), 10) AS normal
    FROM home_readings
    WHERE month IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT i94res, arrival_month, normal, count(admnum) AS n
    FROM normals
    LEFT JOIN (SELECT * FROM entries WHERE arrival_year = 2016) USING (i94res, arrival_month)
    GROUP BY ALL
)
SELECT
    i94res,
    sum(n)::BIGINT AS entries,
    first(arrival_month ORDER BY n DESC, arrival_month)::INT AS busiest_month,
    nullif(corr(n, normal), 'NaN') AS correlation
FROM months
GROUP BY i94res
HAVING count(*) = 12 AND sum(n) > 0
