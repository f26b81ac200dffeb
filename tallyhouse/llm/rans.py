"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

Symbols are assigned round-robin to ``LANES`` 64-bit states that share one stream of 32-bit words. Each block of at
most ``CHECKPOINT_SYMBOLS`` symbols has a checkpoint that records the states and the stream offset. Decoding can
start at any checkpoint, so the decoder is vectorized across blocks, with one array row per block.

The encoded layout is little-endian: the states (u64) of all blocks, their end offsets in the stream (u32), and
then the words.
"""

from functools import cached_property

import numpy as np

LANES, CHECKPOINT_SYMBOLS = 32, 1 << 15
SCALE_BITS = 20

_TOTAL_FREQUENCY = 1 << SCALE_BITS
_STATE_LOWER_BOUND = 1 << 31


class FrequencyTable:
    """Symbol frequencies normalized to 2^20 slots, serialized as one little-endian u32 per symbol."""

    def __init__(self, serialized: bytes):
        self.stored = serialized
        self.sizes = np.frombuffer(serialized, "<u4").astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        if self.sizes.sum() != _TOTAL_FREQUENCY:
            raise ValueError("The frequency table is damaged.")

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table that reserves one slot per observed symbol and allocates the rest in proportion to counts."""
        is_present = counts > 0
        if is_present.sum() > _TOTAL_FREQUENCY:
            raise ValueError(
                f"At most {_TOTAL_FREQUENCY} different symbols can be coded."
            )
        freqs = is_present + (
            counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - is_present.sum())
        ).astype(np.int64)
        freqs[counts.argmax()] += _TOTAL_FREQUENCY - freqs.sum()
        return cls(freqs.astype("<u4").tobytes())

    @cached_property
    def owners(self) -> np.ndarray:
        """The slot-to-symbol lookup table."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a non-empty array of symbols. Every symbol must have a nonzero frequency in ``table``."""
    n_blocks, n_steps = _compute_block_layout(len(symbols))
    blocks = np.full(n_blocks * n_steps * LANES, table.sizes.argmax(), np.int32)
    blocks[: len(symbols)] = symbols
    if not (table.sizes > 0)[blocks].all():
        raise ValueError("A symbol is missing from the frequency table.")
    blocks = blocks.reshape(n_blocks, n_steps, LANES)
    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.int64)
    words = np.empty(blocks.shape, "<u4")
    emit_mask = np.empty(blocks.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = blocks[:, step].astype(np.intp)
        freq = table.sizes[symbol]
        emit_mask[:, step] = needs_renorm = states >> (63 - SCALE_BITS) >= freq
        words[:, step] = states
        quotient, remainder = np.divmod(states >> (needs_renorm * 32), freq)
        states = (quotient << SCALE_BITS) + remainder + table.starts[symbol]
    end_offsets = np.cumsum(np.count_nonzero(emit_mask, axis=(1, 2)))
    return (
        states.astype("<u8").tobytes()
        + end_offsets.astype("<u4").tobytes()
        + words[emit_mask].tobytes()
    )


def decode(encoded: bytes, n_symbols: int, table: FrequencyTable) -> np.ndarray:
    """Decode ``n_symbols`` symbols. Raise ``ValueError`` unless every block ends exactly at the next checkpoint."""
    n_blocks, n_steps = _compute_block_layout(n_symbols)
    states = np.frombuffer(encoded, "<i8", n_blocks * LANES).reshape(n_blocks, LANES)
    end_offsets = np.frombuffer(encoded, "<u4", n_blocks, states.nbytes)
    words = np.frombuffer(encoded, "<u4", offset=states.nbytes + end_offsets.nbytes)
    cursors = np.concatenate(([0], end_offsets[:-1]), dtype=np.int64)
    blocks = np.empty((n_blocks, n_steps, LANES), np.int32)
    for step in range(n_steps):
        slot = states & (_TOTAL_FREQUENCY - 1)
        blocks[:, step] = symbol = table.owners[slot].astype(np.intp)
        states = (
            table.sizes[symbol] * (states >> SCALE_BITS) + slot - table.starts[symbol]
        )
        renorm_indices = np.flatnonzero(states < _STATE_LOWER_BOUND)
        block_indices = renorm_indices // LANES
        read_counts = np.bincount(block_indices, minlength=n_blocks)
        cursors += read_counts
        read_offsets = (cursors - np.cumsum(read_counts))[block_indices] + np.arange(
            len(renorm_indices)
        )
        states.put(
            renorm_indices,
            states.take(renorm_indices) << 32 | words.take(read_offsets, mode="clip"),
        )
    if (states != _STATE_LOWER_BOUND).any() or (cursors != end_offsets).any():
        raise ValueError("The coded symbols do not meet their checkpoints.")
    return blocks.ravel()[:n_symbols]


def _compute_block_layout(n_symbols: int) -> tuple[int, int]:
    n_blocks = -(-n_symbols // CHECKPOINT_SYMBOLS)
    return n_blocks, -(-n_symbols // (n_blocks * LANES))
