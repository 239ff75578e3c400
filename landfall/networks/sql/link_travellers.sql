WITH RECURSIVE numbers AS MATERIALIZED (
    SELECT src_pos, unnest(['a' || nullif(admnum, 99999999999), 't' || insnum]) AS number
    FROM entries
),
reached (src_pos, other_pos) AS (
    SELECT src_pos, src_pos FROM numbers
    UNION
    SELECT r.src_pos, there.src_pos
    FROM reached AS r
    JOIN numbers AS here ON here.src_pos = r.other_pos
    JOIN numbers AS there ON there.number = here.number
)
SELECT src_pos, min(other_pos) AS traveller_pos, count(*) AS visits FROM reached GROUP BY src_pos
