WITH labels AS (
    SELECT
        code,
        regexp_replace(upper(country_name), '^RETIRED: ', '') AS label,
        trim(split_part(split_part(label, ',', 1), '(', 1), ' ') AS plain_name
    FROM country_codes
),
climates AS (
    SELECT trim(upper(country), ' ') AS climate_name, avg(temperature) AS mean_temp
    FROM readings
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT
    code,
    plain_name,
    climate_name,
    (plain_name <> climate_name)::INT AS edits,
    mean_temp,
    (SELECT count(*) FROM entries WHERE i94res = code) AS entries
FROM labels
-- DuckDB's levenshtein counts bytes, so the edit of one character is spelled out: the names agree
-- up to some place, and again after skipping a character in one of them or in both.
LEFT JOIN climates ON list_bool_or(list_transform(
    range(length(plain_name) + 1),
    lambda i: left(plain_name, i) = left(climate_name, i) AND (
        substr(plain_name, i + 2) IN (substr(climate_name, i + 1), substr(climate_name, i + 2))
        OR substr(plain_name, i + 1) = substr(climate_name, i + 2)
    )
))
QUALIFY row_number() OVER (PARTITION BY code ORDER BY edits, climate_name) = 1
