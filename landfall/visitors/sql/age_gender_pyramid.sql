SELECT *, entries / sum(entries) OVER (PARTITION BY i94res, i94visa) AS share
FROM (
    SELECT
        i94res, i94visa, least(floor(i94bir / 5) * 5, 85)::INT AS age_from, gender,
        count(*) AS entries
    FROM entries
    WHERE i94bir >= 0
    GROUP BY ALL
)
