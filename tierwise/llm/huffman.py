"""Vectorized, length-limited canonical Huffman coding of token ids.

A canonical code is fully determined by its code lengths: codewords are assigned in order of length, then id. Because
lengths are capped, a single table lookup on that many bits yields the next id and its code length.
"""

from functools import cached_property

import numpy as np

from tierwise.llm.tasks import lengths_to_offsets

# A codeword plus its bit offset within a byte fits in 32 bits, as does an id packed with its code length.
MAX_CODE_BITS = 24
MAX_VOCAB_SIZE = 2**24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's optimal code length, limited to ``max_bits``, or 0 if the id never occurs.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level sorts the ids and the packages (pairs) from the level
    below by weight. The 2n - 2 lightest top-level items are selected, and an id gains one bit each time it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} different ids need codes of more than {max_bits} bits."
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    weights, leaf_masks = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_count], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Bits are packed most significant bit first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._entries = 1 << (self._width - lengths[self._in_order].astype(np.int64))

    @cached_property
    def _codewords(self) -> np.ndarray:
        """Each id's codeword, left-aligned in 64 bits."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._in_order] = lengths_to_offsets(self._entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern to ``id << 8 | length`` for the codeword it starts with."""
        packed = (self._in_order << 8 | self.lengths[self._in_order]).astype(np.uint32)
        return np.resize(np.repeat(packed, self._entries), 1 << self._width)

    def encode(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode consecutive runs of ids, starting each run on a byte boundary.

        Returns the encoded bytes, the byte offsets of the runs, and each id's bit offset within its run.
        """
        run_offsets = lengths_to_offsets(sizes)
        unpadded_offsets = lengths_to_offsets(self.lengths.take(ids))
        byte_offsets = lengths_to_offsets(
            (np.diff(unpadded_offsets[run_offsets]) + 7) // 8
        )
        relative_bit_offsets = unpadded_offsets[:-1] - np.repeat(
            unpadded_offsets[run_offsets[:-1]], sizes
        )
        bit_offsets = relative_bit_offsets + np.repeat(8 * byte_offsets[:-1], sizes)

        # Combine the codewords that start in the same 32-bit word; any overflow goes into the next word.
        shifted = self._codewords.take(ids) >> (bit_offsets & 31).view(np.uint64)
        group_starts = np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1))
        combined = np.bitwise_or.reduceat(shifted, group_starts)
        word_indices = bit_offsets[group_starts] >> 5
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices] = combined >> np.uint64(32)
        words[word_indices + 1] |= combined.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            relative_bit_offsets,
        )

    def decode(
        self, data: bytes | memoryview, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at ``bit_offsets`` in lockstep and return their concatenated ids."""
        bit_windows = np.ndarray(
            len(data), ">u4", bytes(data) + bytes(3), strides=(1,)
        ).astype(np.uint32)
        block_offsets = lengths_to_offsets(sizes)
        longest_first = np.argsort(-sizes, kind="stable")
        cursors = bit_offsets[longest_first].astype(np.int64)
        output_offsets = block_offsets[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        packed = np.empty(block_offsets[-1], np.uint32)
        mask = (1 << self._width) - 1
        for step, num_active in enumerate(active_counts):
            positions = cursors[:num_active]
            entries = self._table.take(
                bit_windows.take(positions >> 3) >> (32 - self._width - (positions & 7))
                & mask
            )
            packed[output_offsets[:num_active] + step] = entries
            positions += entries & 0xFF
        return packed >> 8
