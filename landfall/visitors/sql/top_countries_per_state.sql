WITH shares AS (
    SELECT
        arrival_year, arrival_month, i94addr, i94res,
        count(*) AS entries,
        count(*) / sum(count(*)) OVER (PARTITION BY arrival_year, arrival_month, i94addr) AS share
    FROM dated_entries
    WHERE i94res IS NOT NULL AND i94addr IN (SELECT code FROM state_codes)
    GROUP BY arrival_year, arrival_month, i94addr, i94res
)
SELECT
    arrival_year, arrival_month, i94addr,
    (row_number() OVER (state ORDER BY entries DESC, i94res::INT))::INT AS position,
    i94res, country_name, entries, share,
    sum(share * share) OVER state AS concentration
FROM shares
LEFT JOIN country_codes ON code = i94res
WINDOW state AS (PARTITION BY arrival_year, arrival_month, i94addr)
QUALIFY position <= 5
