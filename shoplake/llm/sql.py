"""DuckDB queries for the results expressible in SQL, over the tables described in `queries`."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_STARTS = "range(1, len(words) - width + 2)"
_PHRASES = f"[array_to_string(words[i:i + width - 1], ' ') FOR i IN {_STARTS}]"

CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest({_PHRASES}) AS phrase
    FROM items WHERE width > 0
), text_windows AS (
    SELECT doc_id, width, unnest({_STARTS}) AS start, unnest({_PHRASES}) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM text_windows JOIN item_windows USING (width, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
