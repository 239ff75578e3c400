SELECT
    r.extract_file,
    count(*) AS raw_rows,
    count(*) FILTER (r.admnum IS NULL) AS missing_keys,
    count(*) FILTER (r.admnum = 0) AS zero_keys,
    count(*) FILTER (r.admnum <> 0 AND e.admnum IS NULL) AS repeats,
    count(e.admnum) AS entries,
    count(e.admnum) FILTER (isfinite(d.i94bir) AND d.i94bir < 0) AS negative_ages,
    count(e.admnum) FILTER (d.gender IS NOT NULL AND e.gender IS NULL) AS invalid_genders,
    count(e.admnum) FILTER (e.departure_date IS NULL) AS without_departure,
    count(e.admnum) FILTER (e.stay < 0) AS negative_stays
FROM records AS r
JOIN raw_arrivals AS d USING (src_pos)
LEFT JOIN entries AS e USING (src_pos)
GROUP BY r.extract_file
