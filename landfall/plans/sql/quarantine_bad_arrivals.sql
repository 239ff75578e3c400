WITH judged AS (
    SELECT
        src_pos,
        extract_file,
        min(src_pos) OVER (PARTITION BY extract_file, admnum) AS lowest_pos,
        CASE
            WHEN admnum IS NULL OR i94yr IS NULL OR i94mon IS NULL THEN 'missing_field'
            WHEN admnum = 0 THEN 'zero_key'
            WHEN lowest_pos < src_pos THEN 'repeat'
            WHEN (i94yr = year(named_month) AND i94mon = month(named_month)) IS NOT TRUE
                THEN 'wrong_period'
            WHEN month IS DISTINCT FROM named_month THEN 'bad_arrival_date'
        END AS reason
    FROM records
)
SELECT src_pos, extract_file, reason, if(reason = 'repeat', lowest_pos, NULL) AS first_pos
FROM judged
WHERE reason IS NOT NULL
