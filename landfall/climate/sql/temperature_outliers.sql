WITH centred AS (
    SELECT *, median(temperature) OVER same_month AS median_temp
    FROM station_months
    WINDOW same_month AS (PARTITION BY station, month(month))
    QUALIFY count(*) OVER same_month >= 8
),
spread AS (
    SELECT *, 1.4826 * median(abs(temperature - median_temp)) OVER same_month AS spread
    FROM centred
    WINDOW same_month AS (PARTITION BY station, month(month))
)
SELECT
    unnest(station), month, temperature, median_temp, (temperature - median_temp) / spread AS score
FROM spread
WHERE spread >= 0.001 AND abs(score) > 5
