"""DuckDB reference implementations of the corpus queries expressible in SQL, for parity tests."""

from shoplens.llm.queries import URL_RULES


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_TEXT_SQL = "coalesce(text, '')"
_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS length, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS passage
    FROM items WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts),
ahead AS (
    SELECT doc_id, position, list(word) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM words
),
passages AS (
    SELECT doc_id, position, length, array_to_string(words[1:length], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT length FROM windows) ON length <= len(words)
),
hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
           unnest(range(position, position + length)) AS hit
    FROM passages JOIN windows USING (passage, length)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256({_TEXT_SQL}) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY {_TEXT_SQL})
"""

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url
    FROM pages
),
places AS (SELECT page_id, {_ascii_lower_sql("url.host")} AS host, url.path AS path FROM parts)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
