SELECT DISTINCT r.admnum, arrival_date, notice_id, day AS departure_date,
    day - arrival_date AS length_of_stay
FROM records AS r
JOIN (
    SELECT
        notice_id,
        TRY_CAST(trunc(admnum) AS BIGINT) AS admnum,
        DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INT) AS day
    FROM late_departures
    WHERE TRY_CAST(trunc(depdate) AS INT) BETWEEN -715509 AND 2936549
) AS n ON n.admnum = r.admnum AND day - arrival_date BETWEEN 0 AND 365
WHERE r.admnum <> 0 AND r.departure_date IS NULL
