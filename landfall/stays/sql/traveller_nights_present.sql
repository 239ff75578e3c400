WITH covered AS (
    SELECT * FROM (
        SELECT insnum, src_pos, arrival_date + unnest(range(stay))::INT AS night
        FROM entries
        WHERE insnum IS NOT NULL AND stay > 0
    )
    WHERE year(night) = 2016
),
spells AS (
    SELECT insnum, count(DISTINCT src_pos) AS stays, count(DISTINCT night) AS nights
    FROM (
        SELECT *, night - (dense_rank() OVER (PARTITION BY insnum ORDER BY night))::INT AS spell
        FROM covered
    )
    GROUP BY insnum, spell
)
SELECT
    insnum,
    sum(stays)::BIGINT AS stays,
    sum(nights)::BIGINT AS nights,
    count(*) AS spells,
    max(nights) AS longest_spell
FROM spells
GROUP BY insnum
