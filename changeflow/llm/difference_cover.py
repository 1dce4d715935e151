"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from changeflow.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    base = max(size, int(text.max())) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The mod-1 half must end in a padded triple, or comparisons would run into the mod-2 half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    is_run_start = run_start_mask(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]

    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    return _merge_nonsample_suffixes(
        sample, text[:-1] * base + rank[1:], pairs[:-1] * base + rank[2:], size
    )


def _merge_nonsample_suffixes(
    sample: np.ndarray,
    one_symbol_keys: np.ndarray,
    two_symbol_keys: np.ndarray,
    size: int,
) -> np.ndarray:
    """Merge the suffixes starting at multiples of three into the sorted sample.

    Advancing a non-sample and a sample suffix by one or two symbols puts both at sample positions,
    whose ranks break ties. The key arrays encode those symbols and that rank for every position.
    """
    nonsample = 3 * np.argsort(one_symbol_keys[:size:3])
    is_mod1 = sample % 3 == 1
    output_indices = np.arange(len(nonsample))
    output_indices += np.searchsorted(
        one_symbol_keys[sample[is_mod1]], one_symbol_keys[nonsample]
    )
    output_indices += np.searchsorted(
        two_symbol_keys[sample[~is_mod1]], two_symbol_keys[nonsample]
    )
    merged = np.full(size, -1)
    merged[output_indices] = nonsample
    merged[merged < 0] = sample
    return merged
