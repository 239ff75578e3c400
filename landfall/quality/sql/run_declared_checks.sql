WITH measured AS (
    SELECT 'raw_arrivals' AS table_name, count(*) AS n, count(admnum) AS complete,
        count(DISTINCT admnum) AS different
    FROM records
    UNION ALL
    SELECT 'late_departures', count(*), count(notice_id), count(DISTINCT notice_id)
    FROM late_departures
    UNION ALL
    SELECT 'city_temperatures', count(*), count(whole),
        count(DISTINCT (dt, city, country, latitude, longitude)) FILTER (whole IS NOT NULL)
    FROM (SELECT *, dt || city || country || latitude || longitude AS whole FROM city_temperatures)
    UNION ALL
    SELECT 'country_codes', count(*), count(code), count(DISTINCT code) FROM country_codes
    UNION ALL
    SELECT 'port_codes', count(*), count(code), count(DISTINCT code) FROM port_codes
    UNION ALL
    SELECT 'entry_channel_codes', count(*), count(code), count(DISTINCT code)
    FROM entry_channel_codes
    UNION ALL
    SELECT 'state_codes', count(*), count(code), count(DISTINCT code) FROM state_codes
    UNION ALL
    SELECT 'trip_reason_codes', count(*), count(code), count(DISTINCT code) FROM trip_reason_codes
)
SELECT table_name, 'row_count' AS check_name, n::DOUBLE AS observed, n > 0 AS passed FROM measured
UNION ALL
SELECT table_name, 'incomplete_key_share', (n - complete) / nullif(n, 0) AS share,
    coalesce(share <= 0.0005, false)
FROM measured
UNION ALL
SELECT table_name, 'repeated_keys', complete - different, complete = different FROM measured
