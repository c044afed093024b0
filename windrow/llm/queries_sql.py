"""DuckDB SQL reference implementations of the three deduplication queries, intended for small tables."""

_TEXTS = """
texts AS (SELECT doc_id, coalesce(max(text), '') AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_TEXTS},
places AS (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, hex(bytes[place:place]) AS byte, bytes[place:place + 49] AS content FROM places),
judged AS (
    SELECT doc_id, place, byte, octet_length(content) = 50 AND doc_id > min(doc_id) OVER equal AS repeats
    FROM windows WINDOW equal AS (PARTITION BY content)
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged
),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

EXACT_COPIES = rf"""
WITH {_TEXTS},
digests AS (SELECT *, sha256(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM texts),
winners AS (
    SELECT text_sha256, first(doc_id ORDER BY length(text) DESC, doc_id) AS keep_id, count(*) AS group_size
    FROM digests GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM digests JOIN winners USING (text_sha256)"""

NEAR_COPY_COMPONENTS = rf"""
WITH RECURSIVE {_TEXTS},
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM texts
),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onwards AS shingle FROM words
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER onwards = least(n_words, 4)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
