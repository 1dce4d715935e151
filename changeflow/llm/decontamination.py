"""Benchmark contamination detection using a prefix-filtered join and Spark built-in functions.

Each window of a benchmark item is a set of (shingle, offset) pairs. If a match may miss at most
`m` of them, it must contain at least one of any `m + 1`. Only a window's `m + 1` rarest shingles
are therefore joined with the corpus. Each hit gives a candidate position, which is then verified.

Matches carry only a digest of the window's item IDs. The full lists are joined back at the end,
so a header shared by thousands of items costs no more per match than any other window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from changeflow.llm.expressions import ascii_lower, document_key, text_or_empty
from changeflow.llm.tables import join_sparse, store
from changeflow.operators.joins import join_null_safe

# Words are runs of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"

SHINGLE_WORDS = 3


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a matched window) and sorted `item_ids`.
    See `find_windows` for the matching rules.

    Null text has no words. Duplicate rows and null IDs get no special handling, and other columns
    are ignored. An empty corpus produces an empty result, and an empty benchmark produces no hits.
    Long texts are not truncated.
    """
    matches, item_lists = _match_windows(
        documents, benchmark, window_words, containment, SHINGLE_WORDS
    )
    covered_positions = sequence("start", col("start") + col("length") - 1)
    hits = matches.groupBy("doc_key").agg(
        size(_collect_array_union(covered_positions)).alias("n_hit"),
        sort_array(collect_set("item_list")).alias("item_lists"),
    )
    hits = store(hits.withColumn("combination", _digest("item_lists")))
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = documents.select(
        "doc_id", document_key().alias("doc_key"), n_words.alias("n_words")
    )
    # Give each uncontaminated document its own non-matching join key to avoid null-key skew.
    join_key = coalesce("combination", col("doc_key").cast("string").cast("binary"))
    doc_stats = join_null_safe(word_counts, hits, ["doc_key"]).withColumn(
        "combination", join_key
    )
    return doc_stats.join(
        _merge_item_lists(hits, item_lists), "combination", "left"
    ).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def find_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `doc_key`, `start`, `length` (in words) and `item_ids` for each window match.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if shorter.
    It matches a document span of equal length that contains at least the fraction `containment` of
    its shingles at the same offsets; 1 requires an exact match. Matching is ASCII case-insensitive.
    Items without words produce no windows, and a null `item_id` is omitted from `item_ids`.
    """
    matches, item_lists = _match_windows(
        documents, benchmark, window_words, containment, shingle_words
    )
    return matches.join(item_lists, "item_list", "left").drop("item_list")


def _match_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    shingle_words: int,
) -> tuple[DataFrame, DataFrame]:
    """Return matches with their `item_list` digest, and a lookup from digest to `item_ids`."""
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Windows and shingles need words, and containment must lie in (0, 1]."
        )
    windows = store(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    widths = windows.agg(collect_set("width")).first()[0] or [shingle_words]
    probes = _build_corpus_probes(documents, sorted(widths), window_words)
    candidates = join_sparse(
        probes, _build_prefix_index(windows, probes, shingle_words), "shingle"
    )

    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    # The `explode` stops Spark from pushing verification into the join, which loops over every word.
    passage = F.slice("context", start - col("context_start") + 1, length)
    matches = (
        candidates.filter(in_bounds)
        .withColumn("passage", explode(array(passage)))
        .filter(_count_matching_shingles(shingle_words) >= col("needed"))
        .select("doc_key", start.alias("start"), length.alias("length"), "item_list")
    )
    item_lists = windows.select("item_list", "item_ids").dropDuplicates(["item_list"])
    return matches if containment == 1 else matches.distinct(), item_lists


def _merge_item_lists(hits: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Return the sorted union of `item_ids` for each distinct `combination` of lists in `hits`."""
    return (
        hits.select("combination", "item_lists")
        .distinct()
        .select("combination", explode("item_lists").alias("item_list"))
        .join(item_lists, "item_list")
        .groupBy("combination")
        .agg(sort_array(_collect_array_union(col("item_ids"))).alias("item_ids"))
    )


def _digest(array_col: str) -> Column:
    return unhex(sha2(to_json(array_col), 256))


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _shingle_hash(words_col: str, start_col: str, width: int) -> Column:
    """Hash `width` consecutive words, or fewer at the end of the array."""
    return xxhash64(
        *(get(words_col, col(start_col) + offset) for offset in range(width))
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return each distinct `window` with its `item_ids`, shingle `width` and matches `needed`."""
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_list", _digest("item_ids"))
        .withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("shingles", size("window") - col("width") + 1)
        .withColumn(
            "needed", ceil(col("shingles") * lit(containment).cast("decimal(10,9)"))
        )
    )


def _build_corpus_probes(
    documents: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return every corpus shingle with the surrounding words needed to verify a window match."""
    tokenized = documents.select(
        document_key().alias("doc_key"), _extract_words().alias("words")
    )
    # With plain `posexplode`, Spark would tokenize each text again to filter out empty arrays.
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = [_shingle_hash("words", "position", width) for width in widths]
    shingle = explode(array_distinct(array(*shingles))) if widths[1:] else shingles[0]
    context_start = greatest(col("position") - window_words + 1, lit(0))
    return positions.withColumn("shingle", shingle).select(
        "doc_key",
        "position",
        "shingle",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )


def _build_prefix_index(
    windows: DataFrame, probes: DataFrame, shingle_words: int
) -> DataFrame:
    """Index windows by each prefix `shingle` that occurs in the corpus, along with its `offset`."""
    window_shingles = windows.withColumn(
        "offset", explode(sequence(lit(0), col("shingles") - 1))
    )
    window_shingles = window_shingles.withColumn(
        "shingle", _shingle_hash("window", "offset", shingle_words)
    )
    unique_shingles = store(window_shingles.select("shingle").distinct())
    corpus_counts = (
        join_sparse(probes.select("shingle"), unique_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy("count", "offset")
    )
    return store(
        join_null_safe(window_shingles, corpus_counts, ["shingle"])
        .withColumn("in_prefix", rarity_rank <= col("shingles") - col("needed") + 1)
        .filter(col("in_prefix") & col("count").isNotNull())
        .select(
            "shingle",
            "offset",
            "window",
            "shingles",
            col("needed").cast("int"),
            "item_list",
        )
    )


def _count_matching_shingles(shingle_words: int) -> Column:
    """Count same-offset shingle matches in `window` and `passage`, comparing words, not hashes."""

    def matches_at(start: Column) -> Column:
        return F.slice("window", start, shingle_words) == F.slice(
            "passage", start, shingle_words
        )

    return size(F.filter(sequence(lit(1), "shingles"), matches_at))
