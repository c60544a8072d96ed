"""Vectorised tokenisation into arrays of 64-bit word and n-gram hashes, with no Python object per word.

Operators treat equal hashes as equal words. The collision probability for two given words is 1 in 2**64.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierwise.llm.tasks import flatten_bytes

SPACE = 0x20
LONG_WORD_BYTES = 48

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases ASCII letters and maps the separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of ``data``, eight bytes at a time. Eight bytes of padding must follow the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (lengths.astype(np.uint64) * GOLDEN_GAMMA)
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word, truncated at the end of its text."""
        ngrams = self.hashes.copy()
        for step in range(1, length):
            ngrams *= GOLDEN_GAMMA
            ngrams[:-step] += self.hashes[step:] * (self.remaining[:-step] > step)
        return mix64(ngrams)


def split_words(texts: pa.Array | pa.ChunkedArray, split_table: bytes) -> Words:
    """Lower-case ASCII letters and split on the separators in ``split_table``. A null text has no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    raw, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(
            texts.cast(empty.type).fill_null(empty), empty, space
        )
    )
    data = raw.tobytes().translate(split_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = np.ascontiguousarray(boundaries[::2])
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )
