WITH counts AS (
    SELECT attribute, month, value, count(*) AS n
    FROM dated_entries UNPIVOT (value FOR attribute IN (i94res, i94addr, i94mode, i94visa))
    GROUP BY ALL
),
earlier AS (SELECT attribute, (month + INTERVAL 1 MONTH)::DATE AS month, value, n FROM counts),
rises AS (
    SELECT
        attribute, month, value,
        sum(c.n) OVER (PARTITION BY attribute, month) AS total,
        sum(e.n) OVER (PARTITION BY attribute, month) AS earlier_total,
        coalesce(c.n, 0) * earlier_total - coalesce(e.n, 0) * total AS rise
    FROM counts AS c
    FULL JOIN earlier AS e USING (attribute, month, value)
)
SELECT
    attribute,
    year(month) AS arrival_year,
    month(month) AS arrival_month,
    sum(abs(rise) / total / earlier_total) / 2 AS shift,
    first(value ORDER BY rise DESC, value) AS top_gainer,
    max(rise / total / earlier_total) AS gain
FROM rises
WHERE rise IS NOT NULL
GROUP BY ALL
