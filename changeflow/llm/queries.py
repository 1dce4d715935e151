"""Queries that run each corpus operator on its full input table with production settings.

Reports replace large outputs with digests so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from changeflow.llm.alignment import align_tokens, score_links
from changeflow.llm.decontamination import measure_contamination
from changeflow.llm.expressions import text_or_empty
from changeflow.llm.jaccard_join import cluster_similar_documents
from changeflow.llm.licenses import scan_licenses
from changeflow.llm.mentions import SEED_KINDS
from changeflow.llm.neighbours import nearest_neighbours
from changeflow.llm.packing import pack_documents
from changeflow.llm.periodic_runs import collapse_runs
from changeflow.llm.pii import find_personal_data
from changeflow.llm.quality import fit_quality_model
from changeflow.llm.sharding import assign_shards
from changeflow.llm.suffix_dedup import remove_duplicate_substrings
from changeflow.llm.tables import read_table
from changeflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    SPAM_PATTERNS,
    classify_urls,
    create_rule_table,
)

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 4096
SHARDS = 24
RECORD_HEADER_BYTES = 8
MIN_QUALITY = 0.3

# Verdicts keyed by host and path prefix. These take precedence over the spam patterns.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's declared licences and their most restrictive terms."""
    scanned = scan_licenses(read_table(spark, input_dir, "documents"))
    return scanned.withColumns(
        {c: array_join(c, ",") for c in ("licenses", "sentence_ids")}
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document chunk's position in sequences packed to match the corpus source mix."""
    return pack_for_training(read_table(spark, input_dir, "documents")).drop("ids")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site `rule`, or else by spam patterns."""
    site_rules = [(f"||{site}", verdict, 1) for site, verdict in SITE_RULES.items()]
    rules = create_rule_table(
        spark, [*site_rules, *((pattern, BLOCK, 0) for pattern in SPAM_PATTERNS)]
    )
    classified = classify_urls(read_table(spark, input_dir, "pages"), rules)
    site = when(col("pattern").startswith("||"), substr("pattern", lit(3)))
    return classified.select(
        "page_id", "host", "path", site.alias("rule"), "verdict", "pattern"
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one.

    With bounded loads, a row's shard also depends on the other rows, so `grown_shard` cannot be
    guaranteed and is left null.
    """
    records = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(records, "doc_id", SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the removal of substrings of 50 or more bytes that occur in earlier documents."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, input_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the seed spans."""
    doc_spans = find_personal_data(read_table(spark, input_dir, "documents")).spans

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, input_dir, "documents")
    clusters = cluster_similar_documents(documents, shingle_words=4, threshold=0.85)
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, input_dir, t) for t in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each row whose id is divisible by 20."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, input_dir, "documents")
    score = build_quality_score(documents, read_table(spark, input_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def token_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency.

    The tokenizers are loaded from `$TOKENIZER_DIR`.
    """
    tokenizer_files = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_TOKENIZER_FILES
    )
    aligned = align_tokens(read_table(spark, input_dir, "documents"), *tokenizer_files)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored.select("doc_id", *count_cols, "groups_sha256")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count and most repeated run, with digests.

    The digests cover the runs and the collapsed text. Ties are broken by earliest start, then by
    shortest period.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    doc_runs = collapse_runs(documents, min_words=24, min_repeats=3)
    return doc_runs.withColumn(
        "best", aggregate("runs", get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def build_quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a text-only quality model, excluding held-out labels, and return its score column.

    The metadata features are the text's size bucket and whether it is pure ASCII. Language and
    source are excluded to avoid penalizing an entire language or source.
    """
    num_bytes = octet_length(text_or_empty())
    metadata = [floor(log2(num_bytes + 1)), num_bytes == length(text_or_empty())]
    return fit_quality_model(
        documents, labels.filter(~_is_held_out()), metadata
    ).score()


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and add a checksum of each chunk's token ids.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout split by `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
