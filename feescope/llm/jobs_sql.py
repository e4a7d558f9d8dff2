"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. None of them use hashing."""

FILTER_PAGE_URLS = """
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

JUDGE_DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        min(doc_id) OVER (PARTITION BY source, text) AS original
    FROM documents),
repeated_windows AS (
    SELECT doc_id, start FROM (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts))
    WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated_windows, range(8) AS steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT doc_id, host, original, raw, regexp_extract_all(raw, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS line
    FROM (SELECT doc_id, host, original, unnest(string_split(body, chr(10))) AS raw FROM texts)
    WHERE len(words) > 0),
counted_lines AS (
    SELECT *, count(DISTINCT original) OVER (PARTITION BY host, line)
        > CASE WHEN len(words) >= 8 THEN 4
            ELSE greatest(4, 0.002 * count(DISTINCT original) OVER (PARTITION BY host)) END AS frequent
    FROM lines),
line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT raw) AS n_equal, count(*) FILTER (frequent) AS n_frequent,
        sum(len(words)) FILTER (frequent) AS n_lost
    FROM counted_lines GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_equal, 0) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    coalesce(n_frequent, 0) AS n_lines_removed, coalesce(n_lost, 0)::BIGINT AS n_words_removed,
    n_words_removed > 0 AND n_words - n_words_removed < greatest(20, n_words / 4) AS depleted,
    NOT base_failed AND NOT depleted AS kept
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)"""
