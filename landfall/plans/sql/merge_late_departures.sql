WITH notices AS (
    SELECT DISTINCT
        notice_id,
        received_at,
        TRY_CAST(trunc(admnum) AS BIGINT) AS admnum,
        DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INT) AS day
    FROM late_departures
    WHERE TRY_CAST(trunc(depdate) AS INT) BETWEEN -715509 AND 2936549
),
owned AS (
    SELECT src_pos, notice_id, received_at, day
    FROM notices AS n
    JOIN entries AS e ON e.admnum = n.admnum AND e.arrival_date <= n.day
    QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY arrival_date DESC, src_pos DESC) = 1
),
winners AS (
    SELECT * FROM owned
    QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY received_at DESC, notice_id DESC) = 1
)
SELECT
    extract_file,
    admnum,
    arrival_date,
    coalesce(day, e.departure_date) AS departure_date,
    coalesce(coalesce(day, e.departure_date) - arrival_date, -9999) AS length_of_stay,
    notice_id
FROM entries AS e
LEFT JOIN winners USING (src_pos)
