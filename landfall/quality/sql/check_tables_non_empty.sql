SELECT table_name, 'non_empty' AS check_name, observed, observed > 0 AS passed
FROM (
    SELECT 'us_entries' AS table_name, count(*) AS observed FROM sound_entries
    UNION ALL SELECT 'country_codes', count(*) FROM country_codes
    UNION ALL SELECT 'port_codes', count(*) FROM port_codes
    UNION ALL SELECT 'entry_channel_codes', count(*) FROM entry_channel_codes
    UNION ALL SELECT 'state_codes', count(*) FROM state_codes
    UNION ALL SELECT 'trip_reason_codes', count(*) FROM trip_reason_codes
    UNION ALL SELECT 'full_temperature_data', count(*) FROM city_temperatures
    UNION ALL SELECT 'temp_summary', count(*) FROM country_summary
)
