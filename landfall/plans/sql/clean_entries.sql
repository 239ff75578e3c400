SELECT src_pos, * EXCLUDE (delivery_no, src_pos) FROM all_fact_rows WHERE delivery_no IS NULL
