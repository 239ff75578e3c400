WITH nights AS (
    SELECT
        src_pos,
        i94res,
        date_trunc('month', arrival_date + unnest(range(stay))::INT)::DATE AS month
    FROM entries
    WHERE stay > 0
)
SELECT
    i94res,
    month,
    count(*) AS nights,
    count(DISTINCT src_pos) AS stays,
    count(*) / day(last_day(month)) AS average_present
FROM nights
GROUP BY i94res, month
