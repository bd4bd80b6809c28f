"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)])
        AS run
    FROM split, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (run)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
