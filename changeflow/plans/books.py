"""Book catalog jobs: reports, sorting and pagination, updates, search and genre prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, try_divide, when

from changeflow.functions.predicates import all_of, equals, in_range, matches
from changeflow.functions.terms import terms
from changeflow.operators import documents, mutations, ordering, search
from changeflow.operators.classifier import TextClassifier
from changeflow.operators.joins import union_by_name
from changeflow.sources.output import Output, Release
from changeflow.sources.tables import (
    get_published_fingerprint,
    find_upstream_output,
    scan_table,
    get_table_fingerprint,
)

INDEXED_FIELDS = ["title", "author"]
HOLDOUT_INTERVAL = 5

# Titles targeted by the single-book updates and delete.
BACKDATED_TITLE = "Orrowick"
CLASSIC_TITLE = "The Vellmar Ledger"
WITHDRAWN_TITLE = "Salt over Quennet"


def _read_books(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_table(spark, input_dir, "books")


def _reclassify_and_withdraw(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the updated catalog, plus the updated and deleted rows tagged with their `action`."""
    reclassified_df, updated_df = mutations.find_one_and_update(
        books, equals("title", CLASSIC_TITLE), {"genre": "Classic"}
    )
    remaining_df, deleted_df = mutations.find_one_and_delete(
        reclassified_df, equals("title", WITHDRAWN_TITLE)
    )
    updated_df = updated_df.select(lit("updated").alias("action"), "*")
    deleted_df = deleted_df.select(lit("deleted").alias("action"), "*")
    return remaining_df, union_by_name([updated_df, deleted_df])


def book_catalog_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on the catalog, update it and index the result.

    Increments every rating by one, backdates one book by five years, reclassifies one as a classic
    and deletes one. Publishes `counts`, `average_year` and `genres` for the original catalog, the
    updated `books` (also returned), their `text_index`, and the reclassified and deleted books as
    `modified`.
    """
    with Output(spark, output_dir).release() as release:
        release.replace("counts", count_books(spark, input_dir))
        release.replace("average_year", average_publication_year(spark, input_dir))
        books = mutations.increment_where(
            _read_books(spark, input_dir), all_of(), {"rating": 1}
        )
        books = mutations.increment_one(
            books, equals("title", BACKDATED_TITLE), {"publication_year": -5}
        )
        books, modified_df = _reclassify_and_withdraw(books)
        release.replace("books", books, by_key="_id")
        release.replace("modified", modified_df)
        _write_postings(release, books)
        release.set_source(
            "text_index", get_published_fingerprint(release.tables["books"])
        )
        release.replace("genres", genre_counts(spark, input_dir))
    return release.read("books")


def find_and_modify(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reclassify one book, delete another and return both. Publishes the updated `books`."""
    books, modified_df = _reclassify_and_withdraw(_read_books(spark, input_dir))
    return (
        Output(spark, output_dir)
        .publish(books=books, modified=modified_df)
        .read("modified")
    )


def count_books(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all books, those with a publication year, and those published after 2000."""
    return documents.count_where(
        _read_books(spark, input_dir),
        with_year=isnotnull("publication_year"),
        after_2000=in_range("publication_year", above=2000),
    )


def average_publication_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average publication year across the catalog."""
    return documents.global_average(
        _read_books(spark, input_dir), "publication_year", "avg_publication_year"
    )


def genre_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the books in each genre and rank the genres by count."""
    return documents.group_count_sorted(
        _read_books(spark, input_dir), "genre", "book_count"
    )


def sort_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number all books by ascending publication year, nulls first."""
    books = _read_books(spark, input_dir).select("_id", "publication_year")
    return ordering.number_rows(books, ["publication_year", "_id"], "sort_position")


def sort_by_year_and_title(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number all books by descending publication year, then by title."""
    books = _read_books(spark, input_dir).select("_id", "publication_year", "title")
    return ordering.number_rows(
        books, [desc("publication_year"), "title", "_id"], "sort_position"
    )


def page_rows(
    spark: SparkSession, input_dir: str, *, pages: int = 2, size: int = 5
) -> DataFrame:
    """Return the first pages of the catalog, ordered by id."""
    books = _read_books(spark, input_dir).select("_id", "title", "author")
    pages_df = union_by_name(
        ordering.page_rows(books, ["_id"], size, skip=n * size).withColumn(
            "page_no", lit(n + 1)
        )
        for n in range(pages)
    )
    return pages_df.select("_id", "page_no", "page_position", "title", "author")


def skip_rows(spark: SparkSession, input_dir: str, *, count: int = 3) -> DataFrame:
    """Return all books except the first `count` in id order."""
    return ordering.skip_rows(_read_books(spark, input_dir), "_id", count)


def project_include(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the title and author of every book, without the id."""
    return documents.project_include(
        _read_books(spark, input_dir), ["title", "author"], keep_id=False
    )


def project_exclude(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all books without the `isbn` column."""
    return documents.project_exclude(_read_books(spark, input_dir), ["isbn"])


def regex_filters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find titles starting with "The" and authors ending in "Lee" (case-insensitive)."""
    filters = {
        "title_the": matches("title", "^The", ignore_case=True),
        "author_lee": matches("author", "Lee$", ignore_case=True),
    }
    return documents.run_filters(
        _read_books(spark, input_dir).select("_id", "title", "author"), filters
    )


def _write_postings(release: Release, books: DataFrame) -> None:
    release.replace(
        "text_index", search.build_text_index(books, INDEXED_FIELDS), by_key="term"
    )


def _is_clustered_by_id(spark: SparkSession, input_dir: str) -> bool:
    upstream = find_upstream_output(spark, input_dir, "books")
    return upstream is not None and upstream.tables["books"].key == "_id"


def _publish_index(output: Output, input_dir: str) -> None:
    """Publish `text_index`, plus an id-clustered copy of the catalog (`indexed_books`) if needed."""
    books = _read_books(output.spark, input_dir).select("_id", *INDEXED_FIELDS)
    with output.release() as release:
        _write_postings(release, books)
        if not _is_clustered_by_id(output.spark, input_dir):
            release.replace("indexed_books", books, by_key="_id")
        release.set_source(
            "text_index", get_table_fingerprint(output.spark, input_dir, "books")
        )


def _has_index(output: Output, input_dir: str) -> bool:
    if "text_index" not in output:
        return False
    return output.tables["text_index"].source == get_table_fingerprint(
        output.spark, input_dir, "books"
    )


def _search_index(output: Output, input_dir: str, text: str) -> DataFrame:
    hits = search.find_hits(output.read("text_index"), text)
    if _is_clustered_by_id(output.spark, input_dir):
        return scan_table(output.spark, input_dir, "books", hits).select(
            "_id", *INDEXED_FIELDS
        )
    return output.read("indexed_books", hits)


def build_text_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the `text_index` over titles and authors for use by `text_search`."""
    output = Output(spark, output_dir)
    _publish_index(output, input_dir)
    return output.read("text_index")


def text_search(
    spark: SparkSession,
    input_dir: str,
    *,
    text: str = "Road",
    index_dir: str | None = None,
) -> DataFrame:
    """Find books whose title or author contains any word of `text` as a whole word.

    With an index in `index_dir`, only data pages containing matches are read; without one, the
    full catalog is scanned. Raises ValueError if `index_dir` has no index built from the catalog's
    current files.
    """
    if index_dir is None:
        books = _read_books(spark, input_dir).select("_id", *INDEXED_FIELDS)
        return search.search_scan(books, INDEXED_FIELDS, text)
    output = Output(spark, index_dir)
    if not _has_index(output, input_dir):
        raise ValueError(
            f"{index_dir} has no index of this catalog. Run build_text_index again."
        )
    return _search_index(output, input_dir, text)


def index_and_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    text: str = "Road",
) -> DataFrame:
    """Search using the `text_index` in the output, building it first if it is missing or stale."""
    output = Output(spark, output_dir)
    if not _has_index(output, input_dir):
        _publish_index(output, input_dir)
    return _search_index(output, input_dir, text)


def text_search_many(
    spark: SparkSession, input_dir: str, *, hits: int = 5
) -> DataFrame:
    """Batch-search the catalog for all course names, returning the first `hits` books for each."""
    books = _read_books(spark, input_dir)
    courses_df = scan_table(spark, input_dir, "courses")
    queries_df = courses_df.select("_id", "course_name").toDF("search_id", "text")
    results_df = search.search_many(books, INDEXED_FIELDS, queries_df, hits).join(
        books, "_id"
    )
    results_df = results_df.withColumnsRenamed(
        {"search_id": "course_id", "_id": "book_id"}
    )
    return results_df.select("course_id", "hit_no", "book_id", "title")


def predict_book_genre(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on title and author terms to predict missing genres.

    Every fifth id is held out from training. Publishes `predictions` for all books (also
    returned) and the `accuracy` on the holdout set.
    """
    is_held_out = col("_id") % HOLDOUT_INTERVAL == 0
    split = (
        when(isnull("genre"), "unlabeled").when(is_held_out, "test").otherwise("train")
    )
    books = _read_books(spark, input_dir).select(
        "_id",
        split.alias("split"),
        "genre",
        terms(*map(col, INDEXED_FIELDS)).alias("terms"),
    )
    model = TextClassifier.fit(books.filter(equals("split", "train")), label="genre")
    predictions_df = model.predict(books, "predicted_genre")

    with Output(spark, output_dir).release() as release:
        release.replace("predictions", predictions_df)
        test_df = release.read("predictions").filter(equals("split", "test"))
        counts_df = documents.count_where(
            test_df, correct=col("genre") == col("predicted_genre")
        )
        release.replace(
            "accuracy", counts_df.withColumn("share", try_divide("correct", "total"))
        )
    return release.read("predictions")
