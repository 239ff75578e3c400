WITH gaps AS (
    SELECT
        station,
        month,
        temperature - normal AS anomaly_before,
        lead(temperature - normal) OVER series AS anomaly_after,
        date_diff('month', month, lead(month) OVER series) AS span
    FROM station_months
    WINDOW series AS (PARTITION BY station ORDER BY month)
),
missing AS (
    SELECT *, (month + to_months(step))::DATE AS missing_month
    FROM (SELECT *, unnest(range(1, span))::INT AS step FROM gaps WHERE span BETWEEN 2 AND 4)
),
normals AS (
    SELECT station, month(month) AS calendar_month, avg(temperature) AS normal
    FROM station_months
    GROUP BY ALL
)
SELECT
    unnest(m.station),
    missing_month AS month,
    normal + anomaly_before + (anomaly_after - anomaly_before) * step / span AS filled_temp,
    (span - 1)::INT AS gap_months
FROM missing AS m
JOIN normals AS n ON n.station = m.station AND calendar_month = month(missing_month)
