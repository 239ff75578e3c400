SELECT
    src_pos, extract_file, i94yr, i94mon, i94cit, i94res, i94visa, i94mode, i94addr, i94bir, gender,
    arrival_date, departure_date, stay, arrival_year, arrival_month, month
FROM records
