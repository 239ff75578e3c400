WITH sheet AS (
    SELECT *
    FROM (
        SELECT
            coalesce(code, '99') AS state_code, i94visa, lower(strftime(arrival_date, '%b')) AS name
        FROM entries
        LEFT JOIN state_codes ON code = i94addr
        WHERE arrival_year = 2016
    )
    PIVOT (count(*) FOR name IN (
        'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'
    ))
)
SELECT
    * EXCLUDE (months),
    list_sum(months)::BIGINT AS total,
    list_position(months, list_max(months)) AS peak_month
FROM (SELECT *, [jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec"] AS months FROM sheet)
