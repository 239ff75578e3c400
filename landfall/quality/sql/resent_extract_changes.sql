WITH content AS (
    SELECT
        e.delivery_no, e.extract_file, e.admnum, d.gender, d.i94addr,
        if(isfinite(d.arrdate), d.arrdate, NULL) AS arrdate,
        if(isfinite(d.depdate), d.depdate, NULL) AS depdate,
        if(isfinite(d.i94bir), d.i94bir, NULL) AS i94bir,
        if(isfinite(d.i94cit), d.i94cit, NULL) AS i94cit,
        if(isfinite(d.i94mode), d.i94mode, NULL) AS i94mode,
        if(isfinite(d.i94res), d.i94res, NULL) AS i94res,
        if(isfinite(d.i94visa), d.i94visa, NULL) AS i94visa
    FROM all_entries AS e
    JOIN delivered AS d
        ON d.src_pos = e.src_pos AND d.delivery_no IS NOT DISTINCT FROM e.delivery_no
),
originals AS (
    SELECT b.delivery_no, c.* EXCLUDE (delivery_no)
    FROM content AS c
    JOIN (SELECT DISTINCT delivery_no, extract_file FROM resent_arrivals) AS b USING (extract_file)
    WHERE c.delivery_no IS NULL
),
compared AS (
    SELECT
        delivery_no,
        extract_file,
        admnum,
        CASE WHEN o.admnum IS NULL THEN 'added' WHEN n.admnum IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(
            ',',
            if(o.arrdate IS DISTINCT FROM n.arrdate, 'arrdate', NULL),
            if(o.depdate IS DISTINCT FROM n.depdate, 'depdate', NULL),
            if(o.gender IS DISTINCT FROM n.gender, 'gender', NULL),
            if(o.i94addr IS DISTINCT FROM n.i94addr, 'i94addr', NULL),
            if(o.i94bir IS DISTINCT FROM n.i94bir, 'i94bir', NULL),
            if(o.i94cit IS DISTINCT FROM n.i94cit, 'i94cit', NULL),
            if(o.i94mode IS DISTINCT FROM n.i94mode, 'i94mode', NULL),
            if(o.i94res IS DISTINCT FROM n.i94res, 'i94res', NULL),
            if(o.i94visa IS DISTINCT FROM n.i94visa, 'i94visa', NULL)
        ) END AS changed_columns
    FROM originals AS o
    FULL JOIN (SELECT * FROM content WHERE delivery_no IS NOT NULL) AS n
        USING (delivery_no, extract_file, admnum)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
