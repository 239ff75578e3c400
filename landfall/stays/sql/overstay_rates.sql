SELECT
    arrival_year, arrival_month, visatype,
    count(*) AS due,
    count(*) FILTER (departure_date BETWEEN allowed_until + 1 AND DATE '2017-03-31') AS left_late,
    count(*) FILTER (departure_date IS NULL OR departure_date > DATE '2017-03-31') AS not_departed,
    (left_late + not_departed) / due AS overstay_rate
FROM dated_entries
WHERE allowed_until < DATE '2017-03-31' AND coalesce(stay, 0) >= 0
GROUP BY arrival_year, arrival_month, visatype
