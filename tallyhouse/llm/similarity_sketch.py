"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has ``t`` bins. In each of the first ``t`` passes, a new hash function maps every element to a bin and a
value, and each bin keeps the minimum value from the earliest pass that hits it. In pass ``t + i``, all elements map
to bin ``i``, so every bin is filled even for a single element. Passes stop once all bins are filled, which takes
O(n + t log t) time instead of MinHash's O(n t).

Two sketches match in a given bin with probability J, the Jaccard similarity of their sets. The fraction of matching
bins satisfies the same Chernoff bounds as ``t`` independent MinHash values.
"""

import math
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.hashing import hash_words, mix64, seeds, hash_windows

_VALUE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max


def iter_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    for word_hashes in hash_words([text.lower() for text in texts]):
        hashes = np.sort(hash_windows(word_hashes, min(width, len(word_hashes))))
        yield np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def compute_minhash(elements: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes."""
    sketch = np.full(n_bins, _EMPTY_BIN, np.uint64)
    # Later passes never overwrite earlier ones, so batching passes produces the same sketch.
    batch_size = math.ceil(n_bins * (math.log(n_bins) + 2) / len(elements))
    for first_pass in range(0, 2 * n_bins, batch_size):
        passes = np.arange(
            first_pass, min(first_pass + batch_size, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements ^ seeds(2 * n_bins)[passes])
        bin_indices = np.where(
            passes < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, passes - n_bins
        )
        candidates = passes << _VALUE_BITS | hashes >> (64 - _VALUE_BITS)
        np.minimum.at(sketch, bin_indices.ravel().view(np.int64), candidates.ravel())
        if sketch.max() != _EMPTY_BIN:
            break
    return sketch


def compute_band_keys(sketch: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` bins, together with its index, to an LSH bucket key."""
    bands = sketch.reshape(-1, rows_per_band)
    return mix64(bands @ seeds(rows_per_band) + seeds(len(bands)))


def count_required_bands(
    threshold: float, rows_per_band: int, max_miss_rate: float
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``max_miss_rate`` at the threshold."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(max_miss_rate) / math.log(1 - threshold**rows_per_band))
    )
