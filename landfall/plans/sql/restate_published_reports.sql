WITH held AS MATERIALIZED (
    SELECT e.*
    FROM all_entries AS e
    JOIN winning_batches AS w
        ON w.extract_file = e.extract_file AND w.delivery_no IS NOT DISTINCT FROM e.delivery_no
),
owned AS (
    SELECT e.admnum, month, notice_id, received_at, day - arrival_date AS noticed_stay
    FROM (
        SELECT DISTINCT notice_id, received_at, TRY_CAST(trunc(admnum) AS BIGINT) AS admnum,
            DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INT) AS day
        FROM late_departures
        WHERE TRY_CAST(trunc(depdate) AS INT) BETWEEN -715509 AND 2936549
    ) AS n
    JOIN held AS e ON e.admnum = n.admnum AND arrival_date <= day
    QUALIFY arrival_date = max(arrival_date) OVER (PARTITION BY notice_id)
),
corrected AS MATERIALIZED (
    SELECT * FROM held LEFT JOIN owned USING (admnum, month)
    QUALIFY row_number() OVER (
        PARTITION BY admnum, month ORDER BY received_at DESC, notice_id DESC
    ) = 1
),
revisions AS MATERIALIZED (
    SELECT field[1] AS dt, TRY_CAST(field[2] AS DOUBLE) AS averagetemperature,
        field[4] AS city, field[5] AS country, field[6] AS latitude, field[7] AS longitude
    FROM (
        SELECT line_pos, line_text, string_split(line_text, ',') AS field
        FROM temperature_lines
        QUALIFY line_pos > min(line_pos) OVER (PARTITION BY file_name)
    )
    WHERE line_text SIMILAR TO '[^,]+(,(-?[0-9]+(\.[0-9]+)?)?){2}(,[^,]+){4}'
    QUALIFY line_pos = max(line_pos) OVER (PARTITION BY field[1], field[4:])
),
revised_summary AS (
    SELECT country,
        avg(averagetemperature) FILTER (isfinite(averagetemperature)) AS mean_temp,
        stddev_pop(averagetemperature) FILTER (isfinite(averagetemperature)) AS stddev_temp
    FROM (
        FROM revisions
        UNION ALL BY NAME
        FROM city_temperatures ANTI JOIN revisions USING (dt, city, country, latitude, longitude)
    )
    GROUP BY country
),
reissued AS (
    SELECT month, 'demographics_by_channel' AS name, entry_channel AS label, gender AS detail,
        avg(i94bir) AS measure
    FROM corrected LEFT JOIN entry_channel_codes ON code = i94mode
    WHERE i94bir > 0 AND i94mode IS NOT NULL AND delivery_no IS NOT NULL
    GROUP BY month, i94mode, entry_channel, gender
    UNION ALL BY NAME
    SELECT month, 'length_of_stay' AS name, country_name AS label,
        sum(coalesce(noticed_stay, stay)) // count(*) AS measure
    FROM corrected LEFT JOIN country_codes ON code = i94res
    WHERE coalesce(noticed_stay, stay) >= 0
        AND (delivery_no IS NOT NULL OR month IN (SELECT month FROM owned))
    GROUP BY month, i94res, country_name
    UNION ALL BY NAME
    SELECT month, 'state_trip_reasons' AS name, state_name AS label, trip_reason AS detail,
        count(*) AS measure
    FROM corrected
    LEFT JOIN state_codes AS s ON s.code = i94addr
    LEFT JOIN trip_reason_codes AS t ON t.code = i94visa
    WHERE i94visa IS NOT NULL AND delivery_no IS NOT NULL
    GROUP BY month, i94addr, state_name, i94visa, trip_reason
    UNION ALL BY NAME
    SELECT month, 'freqs_and_mean_temps' AS name, country_name AS label, count(*) AS measure,
        mean_temp, stddev_temp
    FROM corrected
    JOIN country_codes ON code = i94res
    JOIN revised_summary ON rtrim(upper(country), ' ') = rtrim(country_name, ' ')
    WHERE delivery_no IS NOT NULL OR EXISTS (FROM revisions)
    GROUP BY month, i94res, country_name, country, mean_temp, stddev_temp
)
SELECT report, 1 AS edition, label, detail, measure, mean_temp, stddev_temp FROM published_rows
UNION ALL
SELECT lower(strftime(month, '%b%Y_')) || name, 2, label, detail, measure, mean_temp, stddev_temp
FROM reissued
WHERE EXISTS (FROM published_rows)
