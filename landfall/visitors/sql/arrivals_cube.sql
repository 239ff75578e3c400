SELECT
    grouping(month, i94res, i94mode, i94visa)::INT AS totalled,
    month, i94res, i94mode, i94visa,
    count(*) AS entries,
    avg(i94bir) FILTER (i94bir > 0) AS average_age,
    avg(stay) FILTER (stay >= 0) AS average_stay
FROM dated_entries
GROUP BY CUBE (month, i94res, i94mode, i94visa)
HAVING count(*) > 0
