WITH kept AS (SELECT i94res, month FROM dated_entries WHERE i94res IS NOT NULL),
calendar AS (
    SELECT i94res, unnest((
        SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM kept
    ))::DATE AS month
    FROM (SELECT DISTINCT i94res FROM kept)
),
counts AS (
    SELECT i94res, month, count(kept.i94res) AS entries
    FROM calendar LEFT JOIN kept USING (i94res, month)
    GROUP BY ALL
)
SELECT
    *,
    entries / nullif(sum(entries) OVER (PARTITION BY month), 0) AS share,
    entries - lag(entries, 1) OVER (PARTITION BY i94res ORDER BY month) AS month_change,
    entries - lag(entries, 12) OVER (PARTITION BY i94res ORDER BY month) AS year_change,
    (sum(entries) OVER (PARTITION BY i94res, year(month) ORDER BY month))::BIGINT AS year_to_date
FROM counts
