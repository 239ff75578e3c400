WITH durations AS (
    SELECT
        i94visa,
        coalesce(departure_date <= DATE '2017-03-31', false) AS departed,
        if(departed, stay, DATE '2017-03-31' - arrival_date) AS days
    FROM entries
    WHERE arrival_date <= DATE '2017-03-31' AND coalesce(stay, 0) >= 0
),
steps AS (
    SELECT i94visa, days, at_risk, count(*) AS departures
    FROM (
        SELECT *, count(*) OVER (PARTITION BY i94visa ORDER BY days DESC) AS at_risk FROM durations
    )
    WHERE departed
    GROUP BY ALL
)
SELECT *, product(1 - departures / at_risk) OVER (PARTITION BY i94visa ORDER BY days) AS survival
FROM steps
