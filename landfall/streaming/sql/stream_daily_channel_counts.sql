SELECT
    arrival_date,
    i94mode,
    count(DISTINCT admnum) FILTER ((filing_date - arrival_date > 7) IS NOT TRUE) AS admissions,
    count(*) FILTER (filing_date - arrival_date > 7) AS late_rows
FROM records
WHERE admnum <> 0 AND arrival_date IS NOT NULL
GROUP BY ALL
