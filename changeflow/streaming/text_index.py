"""Incrementally maintain a text index as documents arrive.

Documents are deduplicated by id, keeping the one with the smallest `seq`. If it arrives after
another version was indexed, that version's postings are retracted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from changeflow.operators.joins import union_by_name
from changeflow.operators.search import build_text_index
from changeflow.sources.layouts import KeySet
from changeflow.sources.output import Output, Release
from changeflow.sources.scratch import materialize
from changeflow.streaming.changelog import (
    WEIGHT,
    added,
    get_current_rows,
    consolidate_by_key,
    compute_changelog,
    as_retractions,
)


def seed_index(output: Output, documents: DataFrame, fields: Sequence[str]) -> None:
    """Build the initial index from the stored documents if it does not exist yet.

    These documents get a null `seq`, which sorts first, so incoming documents never replace them.
    """
    if "postings" not in output:
        seed_docs = documents.select(
            "_id", lit(None).cast("bigint").alias("seq"), *fields
        )
        with output.release() as release:
            _write_index(
                release, added(seed_docs), added(build_text_index(documents, fields))
            )


def index_arrivals(
    arrivals: DataFrame, release: Release, fields: Sequence[str]
) -> None:
    """Update the `documents` and `postings` changelogs from rows of `seq`, `_id` and `fields`."""
    arrivals = materialize(_get_earliest_documents(arrivals, fields))
    existing_docs = get_current_rows(
        release.previous.read("documents", KeySet.of(arrivals, "_id"))
    )
    changes = materialize(
        compute_changelog(
            existing_docs,
            _get_earliest_documents(union_by_name([arrivals, existing_docs]), fields),
        )
    )

    new_postings = added(build_text_index(changes.filter(col(WEIGHT) > 0), fields))
    retracted_postings = as_retractions(
        build_text_index(changes.filter(col(WEIGHT) < 0), fields)
    )
    _write_index(release, changes, union_by_name([new_postings, retracted_postings]))


def read_term_counts(output: Output) -> DataFrame:
    """Return each term's document frequency (`documents`) and total count (`occurrences`)."""
    counts = (
        output.read("postings")
        .groupBy("term")
        .agg(
            F.sum(WEIGHT).alias("documents"),
            F.sum(col("tf") * col(WEIGHT)).alias("occurrences"),
        )
    )
    return counts.filter(col("documents") > 0)


def _write_index(release: Release, documents: DataFrame, postings: DataFrame) -> None:
    release.accumulate_by_key("documents", documents, "_id", consolidate_by_key("_id"))
    release.accumulate_by_key("postings", postings, "term", consolidate_by_key("term"))


def _get_earliest_documents(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    earliest = min_by(struct("seq", *fields), struct("seq")).alias("first")
    return documents.groupBy("_id").agg(earliest).select("_id", "first.*")
