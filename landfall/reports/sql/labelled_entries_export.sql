SELECT
    extract_file,
    admnum,
    arrival_date,
    departure_date,
    i94bir AS age,
    gender,
    (SELECT country_name FROM country_codes WHERE code = i94cit) AS origin_country,
    (SELECT country_name FROM country_codes WHERE code = i94res) AS residence_country,
    (SELECT port_name FROM port_codes WHERE code = i94port) AS port_name,
    (SELECT entry_channel FROM entry_channel_codes WHERE code = i94mode) AS entry_channel,
    (SELECT state_name FROM state_codes WHERE code = i94addr) AS state_name,
    (SELECT trip_reason FROM trip_reason_codes WHERE code = i94visa) AS trip_reason
FROM entries
