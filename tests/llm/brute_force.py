"""Reference implementations of the corpus operators. Too slow for real data, but easy to verify."""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from changeflow.llm.mentions import EDGE_PUNCTUATION

Texts = list[tuple[int | None, str | None]]


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def id_order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def remove_repeated_spans(texts: Texts, window_bytes: int) -> list[tuple]:
    """Return each row's id, byte length, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded, key=lambda row: id_order(row[0])):
        for start in range(len(data) - window_bytes + 1):
            min_id_by_window.setdefault(
                data[start : start + window_bytes], id_order(doc_id)
            )
    rows = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_bytes + 1):
            if min_id_by_window[data[start : start + window_bytes]] < id_order(doc_id):
                removal_mask[start : start + window_bytes] = b"\1" * window_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return rows


def find_similarity_components(
    texts: Texts, shingle_words: int, threshold: str
) -> list[tuple]:
    """Return each row's id, shingle count and connected component id."""
    shingle_sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    components = [{row} for row in range(len(shingle_sets))]
    min_similarity = Fraction(threshold)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    return [
        (doc_id, len(shingles), min((texts[row][0] for row in component), key=id_order))
        for (doc_id, _), shingles, component in zip(texts, shingle_sets, components)
    ]


def benchmark_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def find_contamination(texts: Texts, items: Texts, window_words: int) -> list[tuple]:
    """Return each row's id, word count, contaminated word count and matched benchmark item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = benchmark_words(text)
        for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
            item_ids_by_window[words[start : start + window_words]].add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    rows = []
    for doc_id, text in texts:
        words = benchmark_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return rows


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii(texts: Texts) -> list[tuple]:
    """Return each row's id and PII spans, using the full pattern-word graph and default settings."""
    edges = defaultdict(Counter)
    ngram_counts = Counter()
    mentions = []
    for row, (_, text) in enumerate(texts):
        word_matches = list(
            re.finditer(r"(?:[^\x20\x09-\x0D]|(?<=[0-9]) (?=[0-9]))+", text)
        )
        words, spans = [word[0].lower() for word in word_matches], seed_spans(text)
        ngram_counts.update([*zip(words), *zip(words, words[1:])])
        for word in [
            w
            for w in word_matches
            if all(w.end() <= s or e <= w.start() for _, s, e in spans)
        ]:
            if value := word[0].strip(EDGE_PUNCTUATION):
                start = text.index(value, word.start())
                spans.append(("identifier", start, start + len(value)))
        for kind, start, end in spans:
            value = text[start:end]
            instance = kind, value.lower() if kind == "identifier" else value
            mentions.append((row, instance, (kind, start, end)))
            before = [
                w for w, match in zip(words, word_matches) if match.end() <= start
            ]
            after = [w for w, match in zip(words, word_matches) if match.start() >= end]
            edges[instance].update(
                ("before", *before[-n:]) for n in (1, 2) if len(before) >= n
            )
            edges[instance].update(
                ("after", *after[:n]) for n in (1, 2) if len(after) >= n
            )

    known_instances = {}
    new_instances = {instance: 1.0 for instance in edges if instance[0] != "identifier"}
    while new_instances:
        known_instances |= new_instances
        weights = defaultdict(list)
        for instance, confidence in known_instances.items():
            for pattern, count in edges[instance].items():
                weights[pattern].append(count * confidence)
        scores = {
            p: sum(w) / (ngram_counts[p[1:]] + 1)
            for p, w in weights.items()
            if len(w) >= 3
        }
        new_instances = {}
        for instance in edges.keys() - known_instances.keys():
            error_probs = [
                1 - scores[p] for p in edges[instance] if scores.get(p, 0) >= 0.6
            ]
            if error_probs and len(error_probs) >= 0.02 * len(edges[instance]):
                new_instances[instance] = 1 - math.prod(error_probs)
    spans = defaultdict(list)
    for row, instance, span in mentions:
        spans[row] += [span] * (instance in known_instances)
    return [(doc_id, spans[row]) for row, (doc_id, _) in enumerate(texts)]


def periodic_runs(
    text: str | None, min_words: int = 24, min_repeats: int = 3
) -> tuple[list, str]:
    """Return the periodic runs as `(start, period, length)` tuples, and the collapsed text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    word_to_id = {word: n for n, word in enumerate(words)}
    word_ids, runs = np.array([word_to_id[word] for word in words]), {}
    for period in range(1, len(words) // min_repeats + 1):
        min_matches = max(min_words, min_repeats * period) - period
        matches = (word_ids[:-period] == word_ids[period:]).tobytes()
        for match in (
            re.finditer(b"\1+", matches) if matches.count(1) >= min_matches else ()
        ):
            if len(match[0]) >= min_matches:
                runs.setdefault((match.start(), len(match[0]) + period), period)
    runs = sorted((start, period, length) for (start, length), period in runs.items())
    dropped_positions = {
        n
        for start, period, length in runs
        for n in range(start + period, start + length)
    }
    return runs, " ".join(
        word for n, word in enumerate(words) if n not in dropped_positions
    )


def token_links(
    a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]
) -> tuple[str, list]:
    """Align two `(id, bytes)` token lists, returning serialized groups and each link's id pair."""
    token_index_by_byte = [
        [n for n, (_, data) in enumerate(tokens) for _ in data] for tokens in (a, b)
    ]
    links = [
        (a[a_index][0], b[b_index][0])
        for a_index, b_index in set(zip(*token_index_by_byte))
    ]
    end_offsets = [
        list(accumulate(len(data) for _, data in tokens)) for tokens in (a, b)
    ]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate((a, b)):
        for (token_id, _), end in zip(tokens, end_offsets[side]):
            groups[bisect_left(shared_boundaries, end)][side].append(str(token_id))
    return ";".join("|".join(map(",".join, group)) for group in groups), links
