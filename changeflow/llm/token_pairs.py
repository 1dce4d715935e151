"""Encode batches of texts with two tokenizers so that both outputs decode to identical bytes."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeflow.llm import arrays

# The per-worker cache uses about 170 bytes per word.
MAX_CACHED_WORDS = 600_000

_MAX_CACHED_WORD_BYTES = 64
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
_PIECE_SPACE = "▁"
# A space that follows one of these characters may be part of the same token.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\u180e",
    _PIECE_SPACE,
]
_LETTERS = [*filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))]
_TRAILING_PUNCTUATION = b".,:;!?"
# Sample text used to detect tokenizers whose tokens span multiple words.
_PROBE_TEXT = (
    "It's  one of the best,\n\n in the\xa0 end.\nMr. X, etc. . . 1 2 3 of the  "
)


class TokenBatch(NamedTuple):
    """A batch's token `ids`, their end byte offsets (`ends`), and per-text `offsets` into `ids`."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B). Both encode with a prefix space.

    Texts are encoded word by word when that produces the same ids, as it is several times faster.
    """

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(byte_level_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self.sizes = self._a.get_vocab_size(), self._b.get_piece_size()
        # Internally, B's ids are offset by A's vocabulary size so one list can hold both encodings of a word.
        vocab_bytes = [
            *_byte_level_vocab_bytes(self._a),
            *_sentencepiece_vocab_bytes(self._b),
        ]
        self._spellings = pa.array(vocab_bytes, pa.large_binary())
        self._cache: dict[bytes, bytes] = {}

        self._by_words = False
        full_text_tokens = self.encode(pa.array([_PROBE_TEXT]))
        self._by_words = True
        per_word_tokens = self.encode(pa.array([_PROBE_TEXT]))
        self._by_words = all(
            np.array_equal(x.ids, y.ids)
            for x, y in zip(full_text_tokens, per_word_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Tokenize non-null texts. Texts that are empty or fail either round trip yield no tokens."""
        texts = texts.cast(pa.large_binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        prefixed = pc.if_else(pc.equal(texts, _EMPTY_BYTES), _EMPTY_BYTES, prefixed)
        data, offsets = arrays.text_bytes(prefixed)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_words
            else np.unique(offsets)
        )
        words = _binary_array(data, boundaries).dictionary_encode()
        packed, starts = arrays.text_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids = packed.view(np.int32)
        text_starts = starts[np.searchsorted(boundaries, offsets)] // 4

        token_batches, is_lossless = [], pa.scalar(True)
        for in_vocab, id_offset in (
            (ids < self.sizes[0], 0),
            (ids >= self.sizes[0], self.sizes[0]),
        ):
            positions = np.flatnonzero(in_vocab)
            token_ids = ids[positions]
            token_offsets = np.searchsorted(positions, text_starts)
            token_bytes, ends = arrays.text_bytes(self._spellings.take(token_ids))
            decoded = _binary_array(token_bytes, ends[token_offsets])
            is_lossless = pc.and_(is_lossless, pc.equal(decoded, prefixed))
            token_batches.append(
                TokenBatch(token_ids - id_offset, ends[1:], token_offsets)
            )
        if is_lossless.false_count:
            return self.encode(pc.if_else(is_lossless, texts, _EMPTY_BYTES))
        return tuple(token_batches)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._tokenize([words[i] for i in cache_misses]) if cache_misses else (),
        ):
            encoded[i] = ids
            if (
                len(self._cache) < MAX_CACHED_WORDS
                and len(words[i]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._cache[words[i]] = ids
        return pa.array(encoded, pa.large_binary())

    def _tokenize(self, words: list[bytes]) -> np.ndarray:
        """Return each word's token ids from both tokenizers, packed as 32-bit integers."""
        texts = [word.decode("utf-8", "replace") for word in words]
        encodings = self._a.encode_batch_fast(texts, add_special_tokens=False)
        ids_by_tokenizer = [encoding.ids for encoding in encodings], self._pieces(texts)
        packed = []
        for id_lists, id_offset in zip(ids_by_tokenizer, (0, self.sizes[0])):
            ids, sizes = arrays.list_values(pa.array(id_lists, pa.list_(pa.int32())))
            packed.append(
                _binary_array(ids + id_offset, 4 * arrays.sizes_to_offsets(sizes))
            )
        return pc.binary_join_element_wise(*packed, _EMPTY_BYTES).to_numpy(
            zero_copy_only=False
        )

    def _pieces(self, texts: list[str]) -> list[list[int]]:
        """Encode texts with SentencePiece, compensating for the prefix space that it adds.

        Where that space is unwanted, prepend a newline to absorb it and then drop the prefix tokens.
        """
        inputs = [
            text[1:] if text[0] == " " and text[1:] else f"\n{text}" for text in texts
        ]
        prefix_ids, *encoded = self._b.encode(["\n", *inputs], num_threads=1)
        return [
            ids if len(model_input) < len(text) else ids[len(prefix_ids) :]
            for text, model_input, ids in zip(texts, inputs, encoded)
        ]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where `data` can be split without changing either tokenizer's output.

    Boundaries fall at the start and end of each text, before a run of spaces, between a letter and
    trailing punctuation, and between a single newline and a letter. Characters are classified by
    their last two bytes.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    positions = np.flatnonzero(data[2:-1] <= max(_TRAILING_PUNCTUATION)) + 2
    byte = data[positions]
    prev_bytes = (data[positions - 2], data[positions - 1])
    follows_text = ~_build_suffix_lookup(_WHITESPACE_CHARS)[prev_bytes]
    ends_word = (
        np.isin(byte, list(_TRAILING_PUNCTUATION))
        & _build_suffix_lookup(_LETTERS)[prev_bytes]
    )
    is_boundary[positions[ends_word | (follows_text & (byte == ord(" ")))]] = True
    line_starts = positions[follows_text & (byte == ord("\n"))] + 1
    is_boundary[
        line_starts[
            np.isin(data[line_starts], [letter.encode()[0] for letter in _LETTERS])
        ]
    ] = True
    return np.flatnonzero(is_boundary)


def _build_suffix_lookup(characters: list[str]) -> np.ndarray:
    """Build a lookup table marking the byte pairs that match the UTF-8 suffix of any of `characters`."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if encoded[1:] else slice(None), encoded[-1]] = True
    return table


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves, and code points from U+0100 map to the other bytes.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]
