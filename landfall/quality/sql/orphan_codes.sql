WITH used AS (
    SELECT column_name, code, arrival_date
    FROM entries
    UNPIVOT (code FOR column_name IN (i94cit, i94res, i94port, i94mode, i94addr, i94visa))
),
listed AS (
    SELECT unnest(['i94cit', 'i94res']) AS column_name, code FROM country_codes
    UNION ALL SELECT 'i94port', code FROM port_codes
    UNION ALL SELECT 'i94mode', code FROM entry_channel_codes
    UNION ALL SELECT 'i94addr', code FROM state_codes
    UNION ALL SELECT 'i94visa', code FROM trip_reason_codes
)
SELECT
    column_name,
    code,
    count(*) AS entries,
    min(arrival_date) AS first_seen,
    max(arrival_date) AS last_seen
FROM used
ANTI JOIN listed USING (column_name, code)
GROUP BY ALL
