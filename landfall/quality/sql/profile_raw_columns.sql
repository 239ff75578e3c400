WITH cells AS (
    SELECT extract_file, column_name, number, NULL AS text
    FROM raw_arrivals
    UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (
            admnum, i94yr, i94mon, i94cit, i94res, i94visa, i94mode, i94bir, arrdate, depdate
        )
    )
    UNION ALL
    SELECT extract_file, column_name, NULL, text
    FROM raw_arrivals
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (i94addr, gender))
),
counted AS (
    SELECT
        *,
        text IS NOT NULL OR NOT isnan(number) AS is_value,
        count(*) OVER (PARTITION BY extract_file, column_name, number, text) AS occurrences
    FROM cells
)
SELECT
    extract_file,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (number IS NULL AND text IS NULL) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(DISTINCT (number, text)) FILTER (is_value) AS distinct_count,
    coalesce(max(occurrences) FILTER (is_value), 0) AS top_count,
    min(number) FILTER (is_value) AS min_value,
    max(number) FILTER (is_value) AS max_value
FROM counted
GROUP BY ALL
