WITH versions AS (
    SELECT
        src_pos, i94addr, gender,
        list_transform(
            [i94cit, i94res, i94visa, i94mode, i94bir, arrdate, depdate],
            lambda x: if(isfinite(x), x, NULL)
        ) AS numbers
    FROM raw_arrivals
)
SELECT
    admnum,
    count(*) AS records,
    count(DISTINCT extract_file) AS extracts,
    count(DISTINCT (v.numbers, v.i94addr, v.gender)) AS versions,
    arg_min(extract_file, src_pos) AS first_extract,
    arg_max(extract_file, src_pos) AS last_extract
FROM records
JOIN versions AS v USING (src_pos)
WHERE admnum <> 0
GROUP BY admnum
HAVING count(*) > 1
