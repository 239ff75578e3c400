WITH delays AS (
    SELECT *, if(filing_date >= arrival_date, filing_date - arrival_date, NULL) AS delay
    FROM dated_entries
)
SELECT
    arrival_year,
    arrival_month,
    i94mode,
    count(*) AS entries,
    count(*) - count(delay) AS unusable,
    count(*) FILTER (delay <= 1) AS by_next_day,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY ALL
