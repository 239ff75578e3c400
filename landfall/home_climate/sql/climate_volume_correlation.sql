WITH pairs AS (
    SELECT month, i94res, home_temp, count(*) AS n
    FROM dated_entries
    JOIN (
        SELECT i94res, round(avg(temperature), 10) AS home_temp FROM home_readings GROUP BY ALL
    ) USING (i94res)
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY month ORDER BY n) AS n_place,
        row_number() OVER (PARTITION BY month ORDER BY home_temp) AS temp_place
    FROM pairs
),
ranked AS (
    SELECT
        *,
        avg(n_place) OVER (PARTITION BY month, n) AS n_rank,
        avg(temp_place) OVER (PARTITION BY month, home_temp) AS temp_rank
    FROM placed
)
SELECT
    year(month) AS arrival_year,
    month(month) AS arrival_month,
    count(*) AS countries,
    if(countries >= 3, nullif(corr(n, home_temp), 'NaN'), NULL) AS pearson,
    if(countries >= 3, nullif(corr(n_rank, temp_rank), 'NaN'), NULL) AS spearman
FROM ranked
GROUP BY month
