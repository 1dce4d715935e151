"""Test that sequence packing is lossless, contiguous and in deficit round-robin order."""

import random
import struct
import sys
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from changeflow.llm.packing import DEFICIT_STEP, assemble_sequences, pack_documents
from changeflow.llm.tokens import make_text_encoder
from tests.llm.corpora import make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows
from tests.support.metrics import Run

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *(
        "the",
        "THE",
        "J",
        "It",
        "'s",
        "'LL",
        "'",
        ".",
        "!!",
        ",",
        "$%",
        " ",
        "\n",
        "\x0b",
        "\x1c",
    ),
    *(" ", "́", "̌", "̸", "=", "İ", "ΑΣ", "ß", "日", "😀", "42", "\0"),
    *("É", "Þ", "ÿ", "×", "µ", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def unpack_token_ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encode = make_text_encoder(tokenizer)

    @settings(database=None, deadline=None, max_examples=1_500)
    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
    def assert_matches_tokenizer(text):
        ids = unpack_token_ids(encode(pa.array(["other", text]))[1].as_py())
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids

    assert_matches_tokenizer()


def test_word_cache_memory_is_bounded(tokenizer_file):
    encode = make_text_encoder(Tokenizer.from_file(tokenizer_file))
    encode(pa.array(map("".join, product(ascii_lowercase, repeat=4))))
    cache = encode.__self__
    assert sum(map(sys.getsizeof, [cache, *cache, *cache.values()])) < 40 << 20


def test_full_word_cache_preserves_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr("changeflow.llm.tokens.MAX_CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = generate_text(random.Random(4), 500)
    ids = unpack_token_ids(make_text_encoder(tokenizer)(pa.array([text]))[0].as_py())
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_segments_preserve_all_tokens_and_fill_sequences(documents, tokenizer_file):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [
        *((n, generate_text(rng, rng.randint(1, 300))) for n in range(60)),
        *make_edge_case_texts(),
    ]
    packed = pack_documents(
        documents(rows), tokenizer_file, EOS_TOKEN_ID, sequence_length=512
    )
    segments = packed.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    actual = Counter()
    token_stream = []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for segment in segments:
        ids = unpack_token_ids(segment.ids)
        assert divmod(len(token_stream), 512) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length == len(ids) <= 512 - segment.offset
        actual.update(
            (segment.doc_id, segment.doc_tokens, *token)
            for token in enumerate(ids, segment.start)
        )
        token_stream += ids
    assert actual == expected
    sequences = assemble_sequences(packed).orderBy("sequence_id").collect()
    assert [
        token for sequence in sequences for token in unpack_token_ids(sequence.ids)
    ] == token_stream


def test_order_matches_sequential_deficit_round_robin(table, tokenizer_file, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    weights = {"a": 50, "b": 13, "c": 1}
    rows = [
        (n, generate_text(rng, rng.randint(0, 30)), "abc"[n % 3]) for n in range(90)
    ]
    docs = table("doc_id bigint, text string, source string", rows)
    packed = pack_documents(docs, tokenizer_file, EOS_TOKEN_ID, 50, weights)
    segments = packed.orderBy("sequence_id", "offset").collect()
    token_sources = [
        segment.source for segment in segments for _ in range(segment.length)
    ]

    remaining, expected = Counter(token_sources), []
    deficits = {source: n * DEFICIT_STEP % 1 for n, source in enumerate("cba", 1)}
    while remaining.total():
        for source, weight in weights.items():
            deficits[source] += 50 * weight / 64
            num_tokens = min(int(deficits[source]), remaining[source])
            deficits[source] -= num_tokens
            remaining[source] -= num_tokens
            expected += [source] * num_tokens
    assert token_sources == expected


def test_sequences_match_corpus_source_mix_regardless_of_partitioning(
    table, tokenizer_file
):
    rng = random.Random(3)
    sources = rng.choices(["hot", "warm", None], [6, 3, 1], k=300)
    rows = [(n, generate_text(rng, 30), source) for n, source in enumerate(sources)]
    docs = table("doc_id bigint, text string, source string", rows)
    packed = pack_documents(docs, tokenizer_file, EOS_TOKEN_ID, 1_000)
    assert_rows(
        pack_documents(docs.repartition(7), tokenizer_file, EOS_TOKEN_ID, 1_000), packed
    )

    source_totals = dict(packed.groupBy("source").sum("length").collect())
    total_tokens = sum(source_totals.values())
    grouped = packed.filter(f"sequence_id < {total_tokens // 1_000}").groupBy(
        "sequence_id", "source"
    )
    counts = grouped.sum("length").collect()
    assert len(counts) == 3 * (total_tokens // 1_000)
    assert all(
        abs(count - 1_000 * source_totals[source] / total_tokens) <= 3
        for _, source, count in counts
    )


@pytest.mark.parametrize(
    ("small_sources", "words", "bound"), [(500, 40, 24), (5_000, 2, 64)]
)
def test_large_source_keeps_token_share_among_many_small_sources(
    table, tokenizer_file, small_sources, words, bound
):
    rng = random.Random(4)
    sources = ["large"] * small_sources + [f"small {n}" for n in range(small_sources)]
    rows = [(n, generate_text(rng, words), source) for n, source in enumerate(sources)]
    docs = table("doc_id bigint, text string, source string", rows)
    source_totals, sequence_mix = Counter(), Counter()
    for segment in (
        pack_documents(docs, tokenizer_file, EOS_TOKEN_ID)
        .drop("ids")
        .toArrow()
        .to_pylist()
    ):
        source_totals[segment["source"]] += segment["length"]
        sequence_mix[segment["sequence_id"], segment["source"]] += segment["length"]

    total_tokens = source_totals.total()
    for source, count in source_totals.items():
        deviations = (
            abs(sequence_mix[n, source] - 4096 * count / total_tokens)
            for n in range(total_tokens // 4096)
        )
        assert max(deviations) <= (bound if source == "large" else 7)


def test_token_ids_are_neither_shuffled_nor_broadcast(
    documents, tokenizer_file, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(5)
    docs = documents([(n, generate_text(rng, 20)) for n in range(3_000)]).coalesce(1)
    run = Run(pack_documents(docs, tokenizer_file, EOS_TOKEN_ID))
    (scan,) = run.scans_of("ids:binary")
    assert scan.rows == 3_000 and scan.files > 1 and not scan.is_moved
    assert run.broadcast_rows < 100


def test_output_is_independent_of_block_size_and_bucket_count(
    table, tokenizer_file, configure, monkeypatch
):
    rng = random.Random(6)
    rows = [(n, generate_text(rng, 10), "web") for n in range(200)]
    rows += [(None, None, None), (None, "no id", "web"), (1, "", None), rows[7]] * 2
    docs = table("doc_id bigint, text string, source string", rows).coalesce(1)
    packed = pack_documents(docs, tokenizer_file, EOS_TOKEN_ID, 64)
    assert_rows(
        packed.filter("start = 0").select("doc_id", "source"),
        [row[::2] for row in rows],
    )

    # Force a single task to write more buckets than its open file limit.
    monkeypatch.setattr("changeflow.llm.packing.BLOCK_BITS", 0)
    configure({"spark.sql.shuffle.partitions": 90})
    assert_rows(pack_documents(docs, tokenizer_file, EOS_TOKEN_ID, 64), packed)


def test_missing_source_weight_raises(documents, tokenizer_file):
    with pytest.raises(SparkRuntimeException, match="books has no weight"):
        pack_documents(
            documents([(1, "a"), (2, "b")]),
            tokenizer_file,
            EOS_TOKEN_ID,
            weights={"web": 1},
        )


def test_empty_input(documents, tokenizer_file):
    assert pack_documents(documents([]), tokenizer_file, EOS_TOKEN_ID).isEmpty()
