WITH runs AS (
    SELECT unnest(['2016-06-29', '2016-06-30', '2016-07-01', '2017-12-31'])::DATE AS run_date
),
held AS (
    SELECT run_date, arrival_date
    FROM runs
    JOIN records ON filing_date IS NULL OR filing_date <= run_date
    WHERE admnum <> 0
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY run_date, extract_file, admnum)
)
SELECT
    run_date,
    coalesce(year(arrival_date), -9999) AS arrival_year,
    coalesce(month(arrival_date), -9999) AS arrival_month,
    count(*) AS entries
FROM held
GROUP BY ALL
