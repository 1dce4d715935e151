"""Whole-word text search. A document matches a query if they share at least one term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from changeflow.functions.terms import terms
from changeflow.operators.joins import join_null_safe
from changeflow.sources.layouts import KeySet


def build_text_index(
    documents: DataFrame, fields: Sequence[str], key: str = "_id"
) -> DataFrame:
    """Build an inverted index of `(term, key, tf)` postings, where `tf` is the term frequency.

    Frequencies are computed within each row by run-length encoding its sorted terms.
    """
    sorted_terms = col("_terms")
    run_ends = col("_run_ends")

    def mark_run_end(term: Column, index: Column) -> Column:
        return when(~term.eqNullSafe(get(sorted_terms, index + 1)), index)

    def build_posting(end: Column, run_index: Column) -> Column:
        run_length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            sorted_terms[end].alias("term"), run_length.cast("bigint").alias("tf")
        )

    return (
        documents.select(key, sort_array(_terms_of(fields)).alias("_terms"))
        .withColumn("_run_ends", array_compact(transform(sorted_terms, mark_run_end)))
        .select(key, inline(transform(run_ends, build_posting)))
        .select("term", key, "tf")
    )


def find_hits(index: DataFrame, query: str, key: str = "_id") -> KeySet:
    """Look up the keys of documents matching `query` in the inverted index."""
    return KeySet.of(index.filter(col("term").isin(_search_terms(index, query))), key)


def search_index(
    documents: DataFrame, index: DataFrame, query: str, key: str = "_id"
) -> DataFrame:
    """Return documents matching `query`, pushing the key filter down to the `documents` scan."""
    return find_hits(index, query, key).select(documents)


def search_scan(documents: DataFrame, fields: Sequence[str], query: str) -> DataFrame:
    """Return documents matching `query` in a single scan, for use when no index is available."""
    query_terms = lit(_search_terms(documents, query)).cast("array<string>")
    return documents.filter(arrays_overlap(_terms_of(fields), query_terms))


def search_many(
    documents: DataFrame,
    fields: Sequence[str],
    queries: DataFrame,
    max_hits: int,
    key: str = "_id",
) -> DataFrame:
    """Find the first `max_hits` matching documents, by key, for each `(search_id, text)` query.

    Returns `search_id`, `hit_no` and the key. A query's top hits are among the top hits of its
    terms, so each posting list is truncated to `max_hits` before the join. The result is exact,
    and Spark also applies the limit before the shuffle, so frequent terms do not cause skew.
    """
    postings = documents.select(key, _explode_distinct_terms(fields))
    top_keys_per_term = (
        postings.withColumn(
            "rank", row_number().over(Window.partitionBy("term").orderBy(key))
        )
        .filter(col("rank") <= max_hits)
        .groupBy("term")
        .agg(collect_list(key).alias("keys"))
    )
    query_terms = queries.select("search_id", _explode_distinct_terms(["text"]))
    candidates = array_distinct(flatten(collect_list("keys")))
    return (
        join_null_safe(query_terms, top_keys_per_term, ["term"], "inner")
        .groupBy("search_id")
        .agg(F.slice(sort_array(candidates), 1, max_hits).alias("keys"))
        .select("search_id", posexplode("keys").alias("index", key))
        .select("search_id", (col("index") + 1).alias("hit_no"), key)
    )


def _terms_of(fields: Sequence[str]) -> Column:
    return terms(*(col(field) for field in fields))


def _explode_distinct_terms(fields: Sequence[str]) -> Column:
    return explode(array_distinct(_terms_of(fields))).alias("term")


def _search_terms(df: DataFrame, query: str) -> list[str]:
    """Tokenize the query into Python strings, which allows Parquet predicate pushdown."""
    return df.sparkSession.sql("VALUES (0)").select(terms(lit(query))).first()[0]
