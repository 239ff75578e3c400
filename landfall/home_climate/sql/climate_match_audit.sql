WITH travel AS (
    SELECT rtrim(country_name, ' ') AS name, count(DISTINCT code) AS codes, count(admnum) AS entries
    FROM country_codes
    LEFT JOIN entries ON i94res = code
    GROUP BY ALL
),
climate AS (
    SELECT rtrim(upper(country), ' ') AS name, count(DISTINCT country) AS spellings, count(*) AS n
    FROM city_temperatures
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT
    name,
    coalesce(t.codes, 0) AS codes,
    coalesce(t.entries, 0) AS entries,
    coalesce(c.spellings, 0) AS spellings,
    coalesce(c.n, 0) AS readings,
    CASE
        WHEN t.codes IS NULL THEN 'no_code'
        WHEN c.spellings IS NULL THEN 'no_climate'
        WHEN t.codes > 1 OR c.spellings > 1 THEN 'ambiguous'
        ELSE 'matched'
    END AS status
FROM travel AS t
FULL JOIN climate AS c USING (name)
