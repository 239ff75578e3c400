SELECT
    if(delivery_no IS NULL, 'raw_arrivals', 'resent_arrivals') AS table_name,
    coalesce(delivery_no, 0) AS delivery_no,
    extract_file,
    check_name,
    observed,
    observed = if(starts_with(check_name, 'distinct'), 1, 0) AS passed
FROM batches
UNPIVOT (
    observed FOR check_name IN (
        missing_fields, distinct_years, distinct_months, date_mismatches, name_mismatches
    )
)
