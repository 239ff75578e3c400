SELECT
    i94res, i94visa, stays,
    sorted[(stays * 25 + 99) // 100] AS p25,
    sorted[(stays * 50 + 99) // 100] AS p50,
    sorted[(stays * 75 + 99) // 100] AS p75,
    sorted[(stays * 95 + 99) // 100] AS p95,
    sorted[stays] AS longest
FROM (
    SELECT i94res, i94visa, count(*) AS stays, list(stay ORDER BY stay) AS sorted
    FROM entries
    WHERE stay >= 0
    GROUP BY ALL
)
