"""Brute-force DuckDB reference queries for the corpus report columns that can be expressed in SQL."""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_RULE_MATCHES = f"""
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), located AS (
    SELECT page_id, {_ASCII_LOWER_TEMPLATE.format("part.host")} AS host, part.path AS path FROM addresses
)
SELECT page_id, l.host, l.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
GROUP BY ALL
"""

BOILERPLATE_REMOVAL = r"""
WITH lines AS (
    SELECT doc_id, source, line, position, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT nullif(source, '')) OVER (PARTITION BY bare) >= 8 AS cut FROM lines
)
SELECT d.doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT cut), '') END AS text,
       count(line) AS n_lines,
       count(line) FILTER (WHERE cut) AS n_lines_removed
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id
"""

QUALITY_BASE_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM parts
), repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS position
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

_BENCHMARK_WORDS = rf"regexp_extract_all(coalesce({_ASCII_LOWER_TEMPLATE.format('text')}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS n FROM benchmark WHERE n > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items
), text_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items)) AS n FROM texts)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS names
    FROM (SELECT *, unnest(range(start, start + n)) AS position FROM text_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
