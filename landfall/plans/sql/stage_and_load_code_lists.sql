SELECT 'country_codes' AS dimension, code, country_name AS label FROM country_codes
UNION ALL SELECT 'port_codes', code, port_name FROM port_codes
UNION ALL SELECT 'entry_channel_codes', code, entry_channel FROM entry_channel_codes
UNION ALL SELECT 'state_codes', code, state_name FROM state_codes
UNION ALL SELECT 'trip_reason_codes', code, trip_reason FROM trip_reason_codes
