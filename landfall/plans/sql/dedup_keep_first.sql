SELECT
    src_pos, e.extract_file, e.admnum, d.i94yr, d.i94mon, d.i94cit, d.i94res, d.i94visa, d.i94mode,
    d.i94addr, d.i94bir, d.gender, d.arrdate, d.depdate
FROM entries AS e
JOIN raw_arrivals AS d USING (src_pos)
