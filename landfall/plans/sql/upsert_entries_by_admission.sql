SELECT * EXCLUDE (delivery_no, extract_file, src_pos)
FROM all_fact_rows
QUALIFY row_number() OVER (
    PARTITION BY admnum ORDER BY delivery_no DESC NULLS LAST, src_pos DESC
) = 1
