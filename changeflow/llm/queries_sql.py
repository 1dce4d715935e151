"""DuckDB SQL reference implementations of two corpus queries, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


URL_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT page_id, regexp_extract(
        coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages
), parsed AS (
    SELECT page_id, {_ascii_lower_sql("part.host")} AS host, part.path, part.query FROM parts
), sites(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), spam(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^A-Za-z0-9])' || word || '($|[^A-Za-z0-9])'
    FROM unnest(['casino', 'bets', 'betting', 'pills', 'viagra', 'porn', 'xxx']) t(word)
    UNION ALL VALUES ('/wp-login.php^', '/wp-login\.php($|[^A-Za-z0-9])'), ('.exe|', '\.exe$')
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(sites.verdict, if(spam.pattern IS NULL, 'allow', 'block')) AS verdict,
       coalesce('||' || rule, spam.pattern) AS pattern
FROM parsed
LEFT JOIN sites ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
LEFT JOIN spam ON regexp_matches(host || path || query, regex)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rule) DESC, length(spam.pattern) DESC, spam.pattern DESC
) = 1
"""

_WORDS_SQL = rf"""
regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[first:first + 9] AS words
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) t(first)
    WHERE len(items.words) > 0
), runs AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS first,
           unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM texts, (SELECT DISTINCT len(words) AS size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) AS found
    FROM runs JOIN windows ON run = words, unnest(range(first, first + size)) t(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(found), ','), '')) AS items_sha256,
       found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
