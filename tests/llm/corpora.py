"""Synthetic texts for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CLASHING_NAMES = """
    address bucket component_id copy count doc_key doc_tokens draw home ids key label length norm
    offset pattern position rank row score sequence serial size spans start tags token variant
    verdict words
""".split()

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "vo",
    "än",
    "dri",
    "Ul",
    "ße",
    "to",
    "日",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    lengths = [rng.randint(1, 4) for _ in range(num_words)]
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_texts(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and id collisions."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        None,
        "",
        " \n\t ",
        "word",
        "😀 \0 İ",
        long_text,
        "ab" * 20_000,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    last_id = rows[-1][0]
    extra_rows = [
        (last_id, duplicate_text),
        (last_id, generate_text(rng, 40)),
        (-1, long_text[:5_000]),
    ]
    return [
        *rows,
        *extra_rows,
        (None, duplicate_text),
        (None, generate_text(rng, 40)),
        (None, None),
    ]


def document_rows(texts: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    sources = ["web", "books", "web", None]
    return [
        (
            doc_id,
            text,
            "en" if n % 7 else None,
            sources[n % 4],
            len(text) if text else None,
        )
        for n, (doc_id, text) in enumerate(texts)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})
