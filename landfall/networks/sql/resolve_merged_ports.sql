WITH RECURSIVE ports AS (
    SELECT
        code,
        CASE WHEN port_name LIKE 'Merged (%)%'
            THEN split_part(port_name[9:], ')', 1) END AS successor
    FROM port_codes
),
walk (code, reached, hops) AS (
    SELECT code, code, 0 FROM ports
    UNION ALL
    SELECT w.code, p.successor, w.hops + 1
    FROM walk AS w
    JOIN ports AS p ON p.code = w.reached
    WHERE p.successor IS NOT NULL AND w.hops <= (SELECT count(successor) FROM ports)
),
ends AS (
    SELECT
        w.*,
        CASE
            WHEN p.code IS NULL THEN 'dangling'
            WHEN p.successor IS NOT NULL THEN 'loop'
            WHEN hops = 0 THEN 'current'
            ELSE 'resolved'
        END AS status,
        status IN ('current', 'resolved') AS found,
        (SELECT count(*) FROM entries WHERE i94port = w.code) AS entries
    FROM (
        SELECT code, arg_max(reached, hops) AS reached, max(hops) AS hops FROM walk GROUP BY code
    ) AS w
    LEFT JOIN ports AS p ON p.code = w.reached
)
SELECT
    code,
    if(found, reached, NULL) AS final_code,
    if(found, hops, NULL) AS hops,
    status,
    entries,
    if(found, sum(entries) OVER (PARTITION BY reached), NULL)::BIGINT AS final_entries
FROM ends
