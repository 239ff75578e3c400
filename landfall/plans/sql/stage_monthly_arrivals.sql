SELECT * EXCLUDE (delivery_no, extract_file, src_pos)
FROM all_fact_rows
WHERE delivery_no IS NULL AND src_pos IN (SELECT src_pos FROM sound_entries)
