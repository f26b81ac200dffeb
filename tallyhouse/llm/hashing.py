"""64-bit hashes of words and word n-grams, deterministic across machines."""

from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32


def find_word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    is_space = np.frombuffer((b" " + text + b" ").translate(_IS_SPACE), bool)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return an array of word hashes for each text."""
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = find_word_spans(joined)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = (ends - starts).astype(np.uint64) * seeds(1)
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        positions = starts[pending] + offset
        remaining_bytes = ends[pending] - positions
        chunks = uint64_view[positions] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).view(np.uint64)
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending.tolist():
        hashes[index] = xxh3_64_intdigest(joined[starts[index] : ends[index]])
    return np.split(
        hashes, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    )[:-1]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Return an empty array if the input is shorter than ``width``."""
    return (
        np.correlate(hashes, seeds(width)) if 0 < width <= len(hashes) else hashes[:0]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@cache
def seeds(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed sequence of odd pseudorandom integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15) | 1
