"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), stretches AS (
    SELECT doc_id, origin, substr(digits, 2 * origin + 1, 2 * 299) AS digits
    FROM (SELECT doc_id, digits, unnest(range(0, n_bytes - 99, 200)) AS origin FROM texts)
), windows AS (
    SELECT doc_id, origin + step AS start, substr(digits, 2 * step + 1, 200) AS content
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 99)) AS step FROM stretches)
), repeated AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, start, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS resumed,
        max(start + 100) OVER (PARTITION BY doc_id) AS tail
    FROM repeated QUALIFY resumed IS NULL OR resumed < start
), kept AS (
    SELECT doc_id, any_value(n_bytes) AS n_bytes, count(start) AS n_spans,
        unhex(concat(
            string_agg(digits[2 * coalesce(resumed, 0) + 1 : 2 * start], '' ORDER BY start),
            any_value(substr(digits, 2 * coalesce(tail, 0) + 1))
        )) AS bytes
    FROM texts LEFT JOIN gaps USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(bytes) AS n_removed, n_spans,
    sha256(bytes) AS kept_sha256
FROM kept
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items WHERE width > 0
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), runs AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
), text_windows AS (
    SELECT doc_id, start, width, array_to_string(run[1 : width], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM text_windows JOIN item_windows USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
