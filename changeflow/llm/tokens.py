"""Encode texts as token ids using a `tokenizers` file."""

import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from changeflow.llm.arrays import release_freed_memory, split_text_batches

ID_BYTES = 4
# The per-worker cache uses about 150 bytes per word. Once it is full, new words are encoded on demand.
MAX_CACHED_WORDS = 250_000

# Encoding a slice uses roughly 20x its size in memory.
_SLICE_BYTES = 1 << 20
_MAX_CACHED_WORD_BYTES = 64
# A plain word is Latin-1 letters (unchanged by Unicode normalisation) plus optional trailing punctuation.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = ".,:;!?#$%&*"
# Sample text used to detect tokenizers that are sensitive to case, accents, whitespace or punctuation.
_PROBE_TEXT = (
    "It's  the THE The end.\n\n\tNo, no!! 12 3 Émile: größer a;b? x# x$ x% x& x* "
)


def make_tokenizer_udf(
    spark: SparkSession, tokenizer_file: str, eos_id: int
) -> Callable[[Column], Column]:
    """Create a UDF that encodes non-null texts as little-endian 32-bit token ids followed by `eos_id`.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    eos_bytes = _pack_ids([eos_id])

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        # Workers retain broadcast values between tasks, so the encoder's word cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = make_text_encoder(
                Tokenizer.from_str(state["definition"])
            )
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for batch in split_text_batches(record_batches, _SLICE_BYTES):
            yield pc.binary_join_element_wise(
                state["encoder"](batch["text"]), eos_bytes, b""
            )

    return encode


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Create a text encoder that uses the much faster per-word path when it produces the same ids."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    cache = _WordCache(tokenizer)
    probes = pa.array([_PROBE_TEXT, *added_tokens])
    return (
        cache.by_words if cache.by_words(probes) == cache.whole(probes) else cache.whole
    )


class _WordCache(dict):
    """Per-word token id cache for tokenizers that lowercase, drop whitespace and split off punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        # Precompute each letter's pre-tokenized form so that plain words can skip the slow preprocessing.
        pre_tokenize = (tokenizer.pre_tokenizer or WhitespaceSplit()).pre_tokenize_str
        self._spelling = [
            "".join(part for part, _ in pre_tokenize(chr(code))) for code in range(256)
        ]

    def whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(_decode(text)) for text in _as_bytes(texts)], pa.binary()
        )

    def by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        stem_ids, punctuation_ids = map(
            self._look_up, _split_punctuation(dict_array.dictionary)
        )
        ids = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_array.indices)), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        ids = pa.array(
            list(map(self.__getitem__, _as_bytes(dict_array.dictionary))), pa.binary()
        )
        return ids.take(dict_array.indices)

    def __missing__(self, word: bytes) -> bytes:
        text = _decode(word)
        if text.strip(_LETTERS) or not text:
            ids = self._encode(text)
        else:
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
        if len(self) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _split_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain words into lowercased letters and trailing punctuation. Other words are unchanged."""
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    plain_words = pc.if_else(is_plain, words, "")
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION)), words
    )
    return stems, pc.utf8_ltrim(plain_words, _LETTERS)


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _decode(text: bytes) -> str:
    return text.decode("utf-8", "replace")


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
