WITH pairs AS (
    SELECT
        i94cit,
        i94res,
        count(*) AS entries,
        count(*) / sum(count(*)) OVER (PARTITION BY i94cit) AS origin_share
    FROM entries
    WHERE i94cit IS NOT NULL AND i94res IS NOT NULL
    GROUP BY i94cit, i94res
)
SELECT
    p.i94cit,
    p.i94res,
    p.entries,
    coalesce(r.entries, 0) AS reverse_entries,
    p.entries - reverse_entries AS net_entries,
    p.origin_share
FROM pairs AS p
LEFT JOIN pairs AS r ON r.i94cit = p.i94res AND r.i94res = p.i94cit
WHERE p.i94cit <> p.i94res
