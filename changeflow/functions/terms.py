"""Tokenization and stemming for text search."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

# English words too common to search for.
STOP_WORDS = ("a", "an", "and", "in", "of", "on", "the", "to")


def terms(*texts: Column) -> Column:
    """Tokenize texts into search terms, preserving order and duplicates. Never returns null.

    Terms are lowercase alphanumeric tokens, with stop words removed and plurals stemmed.
    """
    text = lower(concat_ws(" ", *texts))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    filtered_words = F.filter(words, lambda word: ~word.isin(*STOP_WORDS))
    return array_remove(transform(filtered_words, singular), "")


def singular(word: Column) -> Column:
    """Strip a plural suffix, based on Harman, "How effective is suffixing?" (1991)."""
    return (
        when(~word.endswith("s"), word)
        .when(word.rlike("(?<![ae])ies$"), regexp_replace(word, "ies$", "y"))
        .otherwise(regexp_replace(word, "(?<![us])s$", ""))
    )
