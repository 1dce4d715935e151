"""DuckDB reference queries that the tests use to verify the catalog jobs' results."""


def _is_first(title: str) -> str:
    return (
        f"_id IS NOT DISTINCT FROM (SELECT min(_id) FROM books WHERE title = '{title}')"
    )


def _terms(table: str, text: str) -> str:
    """Build a subquery that tokenizes `text` into one row per `_id` and term occurrence.

    DuckDB lowercases one character at a time, so this is inexact for dotted I and final sigma.
    """
    return rf"""(
        SELECT _id, CASE WHEN word LIKE '%ies' AND word[-4:] NOT IN ('aies', 'eies')
                         THEN word[:-4] || 'y'
                         WHEN word LIKE '%s' AND word[-2:] NOT IN ('us', 'ss') THEN word[:-2]
                         ELSE word END AS term
        FROM (SELECT _id, unnest(string_split_regex(lower({text}), '[^\pL\p{{Nd}}]')) AS word
              FROM {table})
        WHERE word NOT IN ('a', 'an', 'and', 'in', 'of', 'on', 'the', 'to') AND term <> ''
    )"""


_BOOK_TERMS = _terms("books", "concat(title, ' ', author)")

EDITED_CATALOG = f"""
SELECT * REPLACE (
    coalesce(rating, 0) + 1 AS rating,
    if({_is_first("Orrowick")}, coalesce(publication_year, 0) - 5, publication_year)
        AS publication_year,
    if({_is_first("The Vellmar Ledger")}, 'Classic', genre) AS genre
)
FROM books WHERE NOT ({_is_first("Salt over Quennet")})
"""

MODIFIED_BOOKS = f"""
SELECT 'updated' AS action, * REPLACE ('Classic' AS genre)
FROM books WHERE {_is_first("The Vellmar Ledger")}
UNION ALL
SELECT 'deleted', * FROM books WHERE {_is_first("Salt over Quennet")}
"""

BOOK_COUNTS = """
SELECT count(*) AS total, count(publication_year) AS with_year,
       count(*) FILTER (publication_year > 2000) AS after_2000
FROM books
"""

AVERAGE_PUBLICATION_YEAR = """
SELECT avg(publication_year::DOUBLE) AS avg_publication_year FROM books HAVING count(*) > 0
"""

RANKED_GENRES = """
SELECT genre, count(*) AS book_count,
       row_number() OVER (ORDER BY book_count DESC, genre NULLS FIRST) AS sort_position
FROM books GROUP BY genre
"""

BOOKS_BY_YEAR = """
SELECT _id, publication_year,
       row_number() OVER (ORDER BY publication_year NULLS FIRST, _id) AS sort_position
FROM books
"""

BOOKS_BY_YEAR_AND_TITLE = """
SELECT _id, publication_year, title,
       row_number() OVER (ORDER BY publication_year DESC NULLS LAST, title NULLS FIRST, _id)
           AS sort_position
FROM books
"""

FIRST_TWO_PAGES = """
SELECT _id, (n // 5 + 1)::INT AS page_no, (n % 5 + 1)::INT AS page_position, title, author
FROM (SELECT *, row_number() OVER (ORDER BY _id) - 1 AS n FROM books) WHERE n < 10
"""

ALL_BUT_FIRST_BOOKS = "SELECT * FROM books ORDER BY _id OFFSET 3"

TITLES_AND_AUTHORS = "SELECT title, author FROM books"

BOOKS_WITHOUT_ISBN = "SELECT * EXCLUDE (isbn) FROM books"

PATTERN_MATCHES = r"""
SELECT 'title_the' AS filter_name, _id, title, author FROM books WHERE lower(title[:3]) = 'the'
UNION ALL
SELECT 'author_lee', _id, title, author FROM books WHERE regexp_matches(author, '(?i)lee\n?\z')
"""

TEXT_INDEX = f"SELECT term, _id, count(*) AS tf FROM {_BOOK_TERMS} GROUP BY ALL"

BOOKS_ABOUT_ROADS = f"""
SELECT _id, title, author FROM books
WHERE _id IN (SELECT _id FROM {_BOOK_TERMS} WHERE term = 'road')
"""

FIRST_BOOKS_PER_COURSE = f"""
WITH hits AS (
    SELECT DISTINCT c._id AS course_id, b._id AS book_id
    FROM {_terms("courses", "course_name")} c JOIN {_BOOK_TERMS} b USING (term)
)
SELECT course_id, (row_number() OVER (PARTITION BY course_id ORDER BY book_id))::INT AS hit_no,
       book_id, title
FROM hits JOIN books ON _id = book_id QUALIFY hit_no <= 5
"""
