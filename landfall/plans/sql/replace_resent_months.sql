SELECT f.* EXCLUDE (delivery_no, extract_file, src_pos), f.delivery_no
FROM all_fact_rows AS f
JOIN winning_batches AS w
    ON w.extract_file = f.extract_file AND w.delivery_no IS NOT DISTINCT FROM f.delivery_no
