"""DuckDB SQL reference implementations of selected queries, used for expected results in tests.

They read views named after the corpus tables and omit columns that require a fitted model.
"""

_WORDS_SQL = r"""
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

PASSAGE_REMOVALS_SQL = f"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
places AS (
    SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
windows AS (
    SELECT row_id, doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT row_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)
"""

TEXT_METRICS_SQL = rf"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
places AS (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
triples AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER doc || ' ' || lead(word, 2) OVER doc AS run
    FROM places
    WINDOW doc AS (PARTITION BY row_id ORDER BY place)
),
repeats AS (SELECT * FROM triples QUALIFY count(run) OVER (PARTITION BY row_id, run) > 1),
covered AS (
    SELECT row_id, count(DISTINCT place) AS repeated
    FROM (SELECT row_id, unnest(range(place, place + 3)) AS place FROM repeats)
    GROUP BY row_id
),
lines AS (
    SELECT row_id, count(*) - count(DISTINCT line) AS doubled
    FROM (SELECT row_id, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(doubled, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_id) LEFT JOIN lines USING (row_id)
"""

URL_RULE_MATCHES_SQL = """
WITH rules (rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path))
    FROM rules
    WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
) AS rule
FROM parts
"""
