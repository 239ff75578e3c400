-- The terms that every statement may use.
WITH
-- Every delivered record. Original extracts have a null delivery_no.
delivered AS NOT MATERIALIZED (
    SELECT *, NULL::INT AS delivery_no FROM raw_arrivals
    UNION ALL BY NAME
    SELECT * FROM resent_arrivals
),
-- The same records with usable values. Unusable ones are null.
all_records AS NOT MATERIALIZED (
    SELECT
        src_pos, extract_file, delivery_no, i94port, i94addr, visatype,
        TRY_CAST(trunc(d.admnum) AS BIGINT) AS admnum,
        TRY_CAST(trunc(d.i94yr) AS INT) AS i94yr,
        TRY_CAST(trunc(d.i94mon) AS INT) AS i94mon,
        TRY_CAST(trunc(d.i94cit) AS INT)::VARCHAR AS i94cit,
        TRY_CAST(trunc(d.i94res) AS INT)::VARCHAR AS i94res,
        TRY_CAST(trunc(d.i94mode) AS INT)::VARCHAR AS i94mode,
        TRY_CAST(trunc(d.i94visa) AS INT)::VARCHAR AS i94visa,
        CASE WHEN isfinite(d.i94bir) AND d.i94bir >= 0 THEN d.i94bir END AS i94bir,
        CASE WHEN d.gender IN ('M', 'F', 'X', 'U') THEN d.gender END AS gender,
        CASE WHEN ltrim(d.insnum, '0') <> '' THEN d.insnum END AS insnum,
        CASE WHEN TRY_CAST(trunc(arrdate) AS INT) BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INT) END AS arrival_date,
        CASE WHEN TRY_CAST(trunc(depdate) AS INT) BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INT) END AS departure_date,
        CASE WHEN dtadfile SIMILAR TO '[0-9]{8}' AND dtadfile[:4] <> '0000'
            THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filing_date,
        CASE WHEN dtaddto SIMILAR TO '[0-9]{8}' AND dtaddto[5:] <> '0000'
            THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS allowed_until,
        CASE WHEN extract_file SIMILAR TO 'i94_[a-z]{3}[0-9]{2}_sub\.parquet'
            THEN try_strptime(extract_file[5:7] || '20' || extract_file[8:9], '%b%Y')::DATE
            END AS named_month,
        departure_date - arrival_date AS stay,
        year(arrival_date) AS arrival_year,
        month(arrival_date) AS arrival_month,
        date_trunc('month', arrival_date)::DATE AS month
    FROM delivered AS d
),
-- The first record of each admission number in each extract or delivery.
all_entries AS NOT MATERIALIZED (
    SELECT * FROM all_records
    WHERE admnum <> 0
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY delivery_no, extract_file, admnum)
),
records AS NOT MATERIALIZED (SELECT * FROM all_records WHERE delivery_no IS NULL),
entries AS NOT MATERIALIZED (SELECT * FROM all_entries WHERE delivery_no IS NULL),
dated_entries AS NOT MATERIALIZED (SELECT * FROM entries WHERE arrival_date IS NOT NULL),
-- What the five period checks observe in each extract or delivery.
batches AS NOT MATERIALIZED (
    SELECT
        r.delivery_no,
        r.extract_file,
        count(*) FILTER (r.admnum IS NULL OR r.i94yr IS NULL OR r.i94mon IS NULL) AS missing_fields,
        count(DISTINCT e.i94yr) AS distinct_years,
        count(DISTINCT e.i94mon) AS distinct_months,
        count(e.admnum) FILTER (
            (e.i94yr = e.arrival_year AND e.i94mon = e.arrival_month) IS NOT TRUE
        ) AS date_mismatches,
        count(e.admnum) FILTER (
            (e.i94yr = year(e.named_month) AND e.i94mon = month(e.named_month)) IS NOT TRUE
        ) AS name_mismatches,
        count(e.admnum) > 0 AND missing_fields + date_mismatches + name_mismatches = 0 AS sound
    FROM all_records AS r
    LEFT JOIN all_entries AS e
        ON e.src_pos = r.src_pos AND e.delivery_no IS NOT DISTINCT FROM r.delivery_no
    GROUP BY r.delivery_no, r.extract_file
),
-- Every entry in the fact's 15 columns, after the three that tell where it came from.
all_fact_rows AS NOT MATERIALIZED (
    SELECT
        delivery_no, extract_file, src_pos,
        admnum, i94bir, gender, i94visa, i94cit, i94res, i94addr, i94mode,
        coalesce(day(arrival_date), -9999) AS arrival_day,
        coalesce(month(arrival_date), -9999) AS arrival_month,
        coalesce(year(arrival_date), -9999) AS arrival_year,
        coalesce(day(departure_date), -9999) AS departure_day,
        coalesce(month(departure_date), -9999) AS departure_month,
        coalesce(year(departure_date), -9999) AS departure_year,
        coalesce(stay, -9999) AS length_of_stay
    FROM all_entries
),
sound_entries AS NOT MATERIALIZED (
    SELECT * FROM entries
    WHERE extract_file IN (SELECT extract_file FROM batches WHERE sound AND delivery_no IS NULL)
),
-- The batch that each month holds once all deliveries are applied.
winning_batches AS NOT MATERIALIZED (
    SELECT extract_file, max(delivery_no) AS delivery_no FROM batches WHERE sound GROUP BY ALL
),
readings AS NOT MATERIALIZED (
    SELECT
        city, country, latitude, longitude,
        CASE WHEN dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND dt >= '0001'
            THEN TRY_CAST(dt AS DATE) END AS date,
        CASE WHEN isfinite(averagetemperature) THEN averagetemperature END AS temperature,
        CASE WHEN isfinite(averagetemperatureuncertainty)
            THEN averagetemperatureuncertainty END AS uncertainty,
        CASE WHEN latitude SIMILAR TO '[0-9]+(\.[0-9]+)?[NS]'
            THEN latitude[:-2]::DOUBLE * if(latitude[-1] = 'S', -1, 1) END AS lat,
        CASE WHEN longitude SIMILAR TO '[0-9]+(\.[0-9]+)?[EW]'
            THEN longitude[:-2]::DOUBLE * if(longitude[-1] = 'W', -1, 1) END AS lon,
        abs(lat) <= 90 AND abs(lon) <= 180 AS located
    FROM city_temperatures
),
-- The monthly values of each station, with its normal for that calendar month.
station_months AS NOT MATERIALIZED (
    SELECT *, avg(temperature) OVER (PARTITION BY station, month(month)) AS normal
    FROM (
        SELECT
            struct_pack(city, country, latitude, longitude) AS station,
            date_trunc('month', date)::DATE AS month,
            avg(temperature) AS temperature
        FROM readings AS r
        WHERE (city || country || latitude || longitude) IS NOT NULL
            AND date IS NOT NULL AND r.temperature IS NOT NULL
        GROUP BY ALL
    )
),
country_summary AS NOT MATERIALIZED (
    SELECT
        country,
        upper(country) AS country_name,
        count(temperature) AS readings,
        avg(temperature) AS mean_temp,
        stddev_pop(temperature) AS stddev_temp
    FROM readings
    GROUP BY country
),
-- The temperatures of each residence code's country.
home_readings AS NOT MATERIALIZED (
    SELECT code AS i94res, date_trunc('month', date)::DATE AS month, temperature
    FROM readings
    JOIN country_codes ON rtrim(upper(country), ' ') = rtrim(country_name, ' ')
    WHERE temperature IS NOT NULL
),
-- The four reports of every sound extract, in common columns, unless a table is empty.
published_rows AS NOT MATERIALIZED (
    WITH fact AS MATERIALIZED (SELECT * FROM sound_entries)
    SELECT
        lower(strftime(month, '%b%Y_')) || name AS report,
        label, detail, measure::DOUBLE AS measure, mean_temp, stddev_temp
    FROM (
        SELECT month, 'demographics_by_channel' AS name, entry_channel AS label,
            gender AS detail, avg(i94bir) AS measure
        FROM fact LEFT JOIN entry_channel_codes ON code = i94mode
        WHERE i94bir > 0 AND i94mode IS NOT NULL
        GROUP BY month, i94mode, entry_channel, gender
        UNION ALL BY NAME
        SELECT month, 'length_of_stay' AS name, country_name AS label,
            sum(stay) // count(*) AS measure
        FROM fact LEFT JOIN country_codes ON code = i94res
        WHERE stay >= 0
        GROUP BY month, i94res, country_name
        UNION ALL BY NAME
        SELECT month, 'state_trip_reasons' AS name, state_name AS label, trip_reason AS detail,
            count(*) AS measure
        FROM fact
        LEFT JOIN state_codes AS s ON s.code = i94addr
        LEFT JOIN trip_reason_codes AS t ON t.code = i94visa
        WHERE i94visa IS NOT NULL
        GROUP BY month, i94addr, state_name, i94visa, trip_reason
        UNION ALL BY NAME
        SELECT month, 'freqs_and_mean_temps' AS name, c.country_name AS label,
            count(*) AS measure, mean_temp, stddev_temp
        FROM fact
        JOIN country_codes AS c ON code = i94res
        JOIN country_summary AS s ON rtrim(s.country_name, ' ') = rtrim(c.country_name, ' ')
        GROUP BY month, i94res, c.country_name, country, mean_temp, stddev_temp
    )
    WHERE EXISTS (FROM country_codes) AND EXISTS (FROM port_codes) AND EXISTS (FROM state_codes)
        AND EXISTS (FROM entry_channel_codes) AND EXISTS (FROM trip_reason_codes)
        AND EXISTS (FROM city_temperatures)
)
