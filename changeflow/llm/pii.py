"""PII detection by bootstrapping from known formats (based on Agichtein and Gravano, 2000).

Emails, IP addresses, card numbers and phone numbers are the seeds. Their adjacent words form
context patterns, such as "customer number _". A pattern is trusted when most of its occurrences in
the corpus are adjacent to known instances. Any word in its slot then becomes a candidate, and newly
discovered instances support further patterns until convergence. Common words that happen to fill a
trusted slot are distinguished from identifiers by their many other contexts.

Any word can be an instance, so the full pattern-instance graph is never materialized. Each
iteration scans the corpus for only the edges it needs and aggregates them before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    posexplode_outer,
    product,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from changeflow.llm.expressions import document_key, let, text_or_empty
from changeflow.llm.mentions import (
    EDGE_PUNCTUATION,
    WORD_SEPARATOR_PATTERN,
    find_seeds,
    seed_words,
    find_value_spans,
)
from changeflow.llm.tables import (
    broadcast_if_small,
    join_sparse,
    prefilter_by_hash,
    store,
)
from changeflow.operators.joins import join_null_safe

DISCOVERED_KIND = "identifier"
CONTEXT_WORDS = 2

_SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"
_SEEDS_SCHEMA = (
    "array<struct<kind string, start int, end int, value string, first int, last int>>"
)
_PATTERN_KEY = ["side", "phrase"]
# Sampling strides: count contexts on progressively larger 1-in-N samples before the full corpus.
_STRIDES = (256, 16)


@dataclass(frozen=True)
class PersonalDataResult:
    """Result of `find_personal_data`.

    `spans` has one row per input row, with `doc_id`, `doc_key` and a `spans` array. Each span has a
    `kind`, `start` and exclusive `end` in code points, ordered by kind (seeds first) and start.
    `patterns` holds the trusted patterns: `phrase`, `side` (before or after the instance),
    `support` and `confidence`.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 3,
    min_trusted_share: float = 0.02,
) -> PersonalDataResult:
    """Find all seed matches and every mention of the identifiers bootstrapped from them.

    A pattern is trusted once it has `min_support` distinct known instances and reaches
    `min_confidence`. A new identifier is accepted when at least `min_trusted_share` of its distinct
    contexts are trusted patterns, so duplicate texts count once. Its belief score is fixed at
    discovery. Words are lowercased for comparison.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null ids get
    no special handling. Other columns are ignored, and empty input returns empty results.
    """
    corpus = _Corpus.of(documents)
    edges = store(_count_cooccurrences(corpus.seeds.select(inline("seeds"))))
    seeds = known_instances = store(
        edges.groupBy("instance").agg(lit(1.0).alias("belief"))
    )
    phrase_counts = edges.select("phrase", col("count").alias("total")).limit(0)
    patterns = edges.limit(0)
    while True:
        supported = store(_filter_by_support(edges, known_instances, min_support))
        new_phrases = store(
            supported.join(phrase_counts, "phrase", "left_anti")[["phrase"]].distinct()
        )
        if not new_phrases.isEmpty():
            phrase_counts = store(
                phrase_counts.unionByName(corpus.count_phrases(new_phrases))
            )
        prev_patterns = patterns
        patterns = store(
            _filter_by_confidence(supported, phrase_counts, min_confidence)
        )
        if patterns.count() == prev_patterns.count():
            break
        candidates = store(
            corpus.fillers(patterns).join(edges, "instance", "left_anti")
        )
        candidates = _drop_common_words(candidates, corpus, min_trusted_share)
        if not candidates.isEmpty():
            edges = store(edges.unionByName(corpus.edges_of(candidates)))
        inferred = _infer_pii_instances(edges, patterns, min_trusted_share)
        known_instances = store(
            known_instances.unionByName(
                inferred.join(known_instances, "instance", "left_anti")
            )
        )

    spans = transform(
        "seeds", lambda s: s.dropFields("first", "last", "instance", "contexts")
    )
    doc_spans = corpus.seeds.select("doc_key.doc_id", "doc_key", spans.alias("spans"))
    if known_instances is not seeds and known_instances.count() > seeds.count():
        discovered = corpus.spans_of(
            store(known_instances.join(seeds, "instance", "left_anti"))
        )
        all_spans = coalesce(concat("spans", "discovered"), "spans")
        doc_spans = (
            join_null_safe(doc_spans, discovered, ["doc_key"])
            .withColumn("spans", all_spans)
            .drop("discovered")
        )
    return PersonalDataResult(doc_spans, corpus.spelled_out(patterns))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [_redact_text(*pair) if all(pair) else None for pair in pairs], pa.string()
        )

    # Only send texts that need redaction to the Python worker.
    text_to_redact = when(F.size(spans) > 0, make_valid_utf8(text))
    return coalesce(redact_batch(text_to_redact, spans), text)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class _Corpus:
    """Document `texts` and their `seeds`. Phrases and instances are identified by hash."""

    texts: DataFrame
    seeds: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> "_Corpus":
        def annotate_seeds(hashes: Column) -> Column:
            def annotate_seed(seed: Column) -> Column:
                contexts = _context_patterns(
                    lambda i: get(hashes, i), seed["first"], seed["last"]
                )
                seed = seed.withField("instance", xxhash64(seed["kind"], seed["value"]))
                return seed.withField("contexts", contexts).dropFields("value")

            return transform("seeds", annotate_seed)

        text = make_valid_utf8(text_or_empty()).alias("text")
        texts = documents.select(document_key().alias("doc_key"), text)
        scanned = texts.withColumn(
            "seeds", _make_row_udf(find_seeds, _SEEDS_SCHEMA)("text")
        )
        hashes = when(F.size("seeds") > 0, transform(_words(), _word_hash))
        return cls(
            texts,
            store(
                scanned.select("doc_key", let(hashes, annotate_seeds).alias("seeds"))
            ),
        )

    def count_phrases(self, phrases: DataFrame) -> DataFrame:
        """Count the occurrences of each `phrase` in the corpus as `total`."""
        hashes = array(
            *(_phrase_hash(_word_hash_at, col("position"), size) for size in _sizes())
        )
        all_phrases = self._places().select(explode(hashes).alias("phrase"))
        candidates = prefilter_by_hash(all_phrases, col("phrase"), phrases)
        return (
            candidates.groupBy("phrase")
            .agg(count("*").alias("total"))
            .join(phrases, "phrase")
        )

    def fillers(self, patterns: DataFrame) -> DataFrame:
        """Return each `instance` matched by `patterns`, with its pattern count as `trusted`."""
        slots = self._slots().select("instance", inline("contexts"))
        candidates = prefilter_by_hash(
            slots, col("phrase"), patterns.select("phrase")
        ).distinct()
        matches = join_null_safe(candidates, patterns, _PATTERN_KEY, "inner")
        return matches.groupBy("instance").agg(count("*").alias("trusted")).dropna()

    def edges_of(self, instances: DataFrame, stride: int = 1) -> DataFrame:
        """Return the pattern-instance edges for `instances` in a 1-in-`stride` sample of texts."""
        instance_keys = instances.select("instance")
        edges = _count_cooccurrences(
            prefilter_by_hash(self._slots(stride), col("instance"), instance_keys)
        )
        return join_null_safe(edges, instance_keys, ["instance"], "inner")

    def spans_of(self, instances: DataFrame) -> DataFrame:
        """Return the `discovered` spans for each `doc_key` that mentions any of `instances`."""
        mentions = join_sparse(self._slots(), instances, "instance")
        positions = store(
            mentions.groupBy("doc_key").agg(collect_set("position").alias("numbers"))
        )
        texts = prefilter_by_hash(
            self.texts, col("doc_key.text_hash"), positions.select("doc_key.text_hash")
        )
        texts = texts.join(broadcast_if_small(positions), "doc_key")
        spans = _make_row_udf(_discovered_spans, _SPANS_SCHEMA)(
            "text", "numbers"
        ).alias("discovered")
        return store(texts.select("doc_key", spans).distinct())

    def spelled_out(self, patterns: DataFrame) -> DataFrame:
        """Resolve each pattern's `phrase` hash to text. Evaluating the result scans the corpus."""
        position = col("position")
        phrases = (
            struct(
                _phrase_hash(_word_hash_at, position, size).alias("phrase"),
                array_join(F.slice("words", position + 1, size), " ").alias("text"),
            )
            for size in _sizes()
        )
        matches = join_sparse(
            self._places().select(inline(array(*phrases))), patterns, "phrase"
        )
        return (
            matches.withColumn("phrase", col("text"))
            .select(*patterns.columns)
            .distinct()
        )

    def _places(self) -> DataFrame:
        texts = self.texts.select("doc_key", _words().alias("words"))
        return texts.select("*", posexplode_outer("words").alias("position", "word"))

    def _slots(self, stride: int = 1) -> DataFrame:
        """Return every non-seed word as an `instance` with its `contexts`.

        Seeds are recomputed per row because joining to the stored seeds would shuffle all words.
        """
        texts = self.texts
        if stride > 1:
            texts = texts.where(col("doc_key.text_hash") % stride == 0)
        seed_positions = _make_row_udf(seed_words, "array<int>")("text").alias("taken")
        non_seed_positions = array_except(
            sequence(lit(0), F.size("words") - 1), "taken"
        )
        tokens = texts.select("doc_key", _words().alias("words"), seed_positions)
        tokens = tokens.select(
            "doc_key", "words", explode_outer(non_seed_positions).alias("position")
        )
        position = col("position")
        instance = _word_hash(btrim(get("words", position), lit(EDGE_PUNCTUATION)))
        contexts = _context_patterns(_word_hash_at, position, position).alias(
            "contexts"
        )
        return tokens.select("doc_key", position, instance.alias("instance"), contexts)


def _make_row_udf(function: Callable, ddl: str) -> Callable[..., Column]:
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(v.as_py() for v in row)) for row in zip(*columns)], arrow_type
        )

    return apply


def _discovered_spans(text: str, positions: list[int]) -> list[tuple]:
    return [
        (DISCOVERED_KIND, *span) for span in find_value_spans(text, sorted(positions))
    ]


def _words() -> Column:
    return split(lower("text"), WORD_SEPARATOR_PATTERN)


def _word_hash(word: Column) -> Column:
    return when(word != "", xxhash64(word))


def _word_hash_at(position: Column) -> Column:
    return _word_hash(get("words", position))


def _sizes() -> range:
    return range(1, CONTEXT_WORDS + 1)


def _phrase_hash(
    hash_at: Callable[[Column], Column], start: Column, size: int
) -> Column:
    """Hash the `size` words beginning at `start`, or return null if they are out of bounds."""
    word_hashes = [hash_at(start + offset) for offset in range(size)]
    return when(
        word_hashes[0].isNotNull() & word_hashes[-1].isNotNull(), xxhash64(*word_hashes)
    )


def _context_patterns(
    hash_at: Callable[[Column], Column], first: Column, last: Column
) -> Column:
    """Return the patterns immediately before word index `first` and after word index `last`."""
    return array(
        [
            struct(
                lit(side).alias("side"),
                _phrase_hash(hash_at, start, size).alias("phrase"),
            )
            for size in _sizes()
            for side, start in (("before", first - size), ("after", last + 1))
        ]
    )


def _count_cooccurrences(mentions: DataFrame) -> DataFrame:
    """Count the co-occurrences of each pattern and `instance` as `count`."""
    pairs = mentions.select("instance", inline("contexts")).where(isnotnull("phrase"))
    return pairs.groupBy(*_PATTERN_KEY, "instance").count()


def _filter_by_support(
    edges: DataFrame, known_instances: DataFrame, min_support: int
) -> DataFrame:
    pattern_stats = (
        join_null_safe(edges, known_instances, ["instance"], "inner")
        .groupBy(*_PATTERN_KEY)
        .agg(
            count("*").alias("support"),
            F.sum("count").alias("filled"),
            F.sum(col("count") * col("belief")).alias("believed"),
        )
    )
    return pattern_stats.where(col("support") >= min_support)


def _filter_by_confidence(
    patterns: DataFrame, phrase_counts: DataFrame, min_confidence: float
) -> DataFrame:
    """Keep the patterns that reach `min_confidence`.

    Confidence is the belief-weighted share of a pattern's occurrences, smoothed by adding one to
    the denominator.
    """
    confidence = F.round(col("believed") / (greatest("total", "filled") + 1), 9)
    scored = patterns.join(phrase_counts, "phrase").withColumn("confidence", confidence)
    return scored.where(confidence >= min_confidence).select(
        *_PATTERN_KEY, "support", "confidence"
    )


def _drop_common_words(
    candidates: DataFrame, corpus: _Corpus, min_share: float
) -> DataFrame:
    """Prune candidates that cannot reach `min_share`, to avoid computing their many edges.

    A word's context count in a sample is a lower bound on its count in the corpus, so no valid
    candidate is dropped. Pruned words are re-evaluated whenever more patterns become trusted.
    """
    for stride in _STRIDES:
        if candidates.isEmpty():
            break
        context_counts = corpus.edges_of(candidates, stride).groupBy("instance").count()
        may_pass = isnull("count") | (col("trusted") / col("count") >= min_share)
        candidates = store(
            join_null_safe(candidates, context_counts, ["instance"])
            .where(may_pass)
            .drop("count")
        )
    return candidates


def _infer_pii_instances(
    edges: DataFrame, patterns: DataFrame, min_share: float
) -> DataFrame:
    """Return the instances whose share of trusted contexts is at least `min_share`.

    An instance's `belief` is the noisy-OR of its trusted patterns' confidences.
    """
    belief = F.round(1 - product(1 - col("confidence")), 9).alias("belief")
    return (
        join_null_safe(edges, patterns, _PATTERN_KEY)
        .groupBy("instance")
        .agg(belief, (count("confidence") / count("*")).alias("trusted_share"))
        .where(isnotnull("belief") & (col("trusted_share") >= min_share))
        .drop("trusted_share")
    )
