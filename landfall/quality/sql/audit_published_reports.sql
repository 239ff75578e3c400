WITH stored AS MATERIALIZED (SELECT * FROM published_rows),
reports AS (
    SELECT lower(strftime(month, '%b%Y_')) || name AS report, counts_entries, fact_rows
    FROM (SELECT month, count(*) AS fact_rows FROM sound_entries GROUP BY month),
        (VALUES ('demographics_by_channel', false), ('length_of_stay', false),
                ('state_trip_reasons', true), ('freqs_and_mean_temps', true)
        ) AS kinds (name, counts_entries)
    WHERE EXISTS (FROM country_codes) AND EXISTS (FROM port_codes) AND EXISTS (FROM state_codes)
        AND EXISTS (FROM entry_channel_codes) AND EXISTS (FROM trip_reason_codes)
        AND EXISTS (FROM city_temperatures)
),
measured AS (
    SELECT
        report, counts_entries,
        coalesce(sum(copies), 0) AS row_count,
        count(copies) = count(label) AS labelled,
        count(*) FILTER (copies > 1) AS repeated,
        fact_rows - coalesce(sum(total), 0)::BIGINT AS unreported,
        first(label ORDER BY highest DESC, label NULLS LAST) AS top_label
    FROM reports
    LEFT JOIN (
        SELECT report, label, count(*) AS copies, sum(measure) AS total, max(measure) AS highest
        FROM stored
        GROUP BY report, label, detail
    ) USING (report)
    GROUP BY report, counts_entries, fact_rows
)
SELECT report, 'non_empty' AS check_name, row_count::VARCHAR AS observed, row_count > 0 AS passed
FROM measured
UNION ALL
SELECT report, 'all_labelled', labelled::VARCHAR, labelled FROM measured
UNION ALL
SELECT report, 'repeated_labels', repeated::VARCHAR, repeated = 0 FROM measured
UNION ALL
SELECT report, 'unreported_entries', unreported::VARCHAR, unreported = 0
FROM measured WHERE counts_entries
UNION ALL
SELECT report, 'top_label', top_label, top_label IS NOT NULL FROM measured WHERE counts_entries
