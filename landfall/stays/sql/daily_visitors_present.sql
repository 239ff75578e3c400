WITH stays AS (
    SELECT coalesce(code, '99') AS state_code, arrival_date, departure_date, count(*) AS n
    FROM dated_entries
    LEFT JOIN state_codes ON code = i94addr
    WHERE coalesce(stay, 0) >= 0
    GROUP BY ALL
)
SELECT
    state_code,
    day,
    sum(if(arrival_date = day, n, 0))::BIGINT AS arrivals,
    sum(if(departure_date = day, n, 0))::BIGINT AS departures,
    sum(if(arrival_date <= day AND coalesce(departure_date > day, true), n, 0))::BIGINT AS present,
    sum(if(arrival_date <= day AND departure_date IS NULL, n, 0))::BIGINT AS present_open
FROM (SELECT *, DATE '2016-01-01' + unnest(range(366))::INT AS day FROM stays)
GROUP BY ALL
