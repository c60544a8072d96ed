"""Tokenize documents with any ``tokenizers`` tokenizer file, storing the ids as one binary value per document.

Ids are packed as little-endian unsigned 32-bit integers. Spark copies a binary value as a single buffer, whereas
an array would be converted element by element at every step.
"""

import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierwise.llm.tasks import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    find_in_sorted,
    unique_with_indices,
    with_computed_columns,
)
from tierwise.llm.words import SPACE, Words, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker clears its word cache once it holds more than this many token ids.
REMEMBERED_IDS = 2**23

_WHITESPACE_TO_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_PROBE_TEXT = " A  word's\tend,\n\nand 12 More .\r\n" + " ".join(
    f"Word{punct}s" for punct in string.punctuation
)


def tokenize(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int | None = None,
    by_words: bool = False,
) -> DataFrame:
    """Add or replace the packed ``ids`` of each row's full ``text``, with no special tokens other than ``end_id``.

    ``by_words`` caches the ids of each distinct word, which gives the same result several times faster. It requires
    a tokenizer that drops ASCII whitespace, splits where punctuation follows a letter, and applies no normalization
    beyond lowercasing to words of ASCII letters. Null text is treated as empty, invalid UTF-8 is decoded with
    replacement characters, and empty input gives empty output.
    """
    if end_id is not None and not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit 32 bits.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_words and not _CachingEncoder(tokenizer_json).works_by_words():
        raise ValueError(
            f"{tokenizer_file} encodes white space or looks across words, so it needs whole texts."
        )
    encoder = docs_df.sparkSession.sparkContext.broadcast(
        _CachingEncoder(tokenizer_json)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = (
            encoder.value.by_words(texts) if by_words else encoder.value.whole(texts)
        )
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return [packed(ids, offsets)]

    return with_computed_columns(
        docs_df, F.make_valid_utf8("text"), encode, "ids binary"
    )


def pack_ids(df: DataFrame) -> DataFrame:
    """Add or replace packed ``ids`` from the ``token_ids`` array. Null arrays become empty; null ids are dropped."""

    def pack(id_lists: pa.Array) -> list[pa.Array]:
        return [
            packed(
                id_lists.flatten().to_numpy(),
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        ]

    return with_computed_columns(
        df, F.array_compact(F.col("token_ids").cast("array<int>")), pack, "ids binary"
    )


def unpack_ids(df: DataFrame) -> DataFrame:
    """Add or replace the ``token_ids`` array from packed ``ids``. Null becomes an empty array."""

    def unpack(values: pa.Array) -> list[pa.Array]:
        ids, lengths = unpack_to_numpy(values)
        return [to_list_array(ids.astype(np.int32), lengths)]

    return with_computed_columns(df, F.col("ids"), unpack, "token_ids array<int>")


def packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    return to_binary_array(
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    )


def unpack_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of all values and the number of ids in each."""
    data, offsets = flatten_bytes(values.fill_null(b""))
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError(f"Packed ids must have {TOKEN_ID_DTYPE.itemsize} bytes each.")
    return data.view(TOKEN_ID_DTYPE), np.diff(offsets) // TOKEN_ID_DTYPE.itemsize


class _CachingEncoder:
    """A tokenizer with a cache of token ids per word. Each worker has its own copy, reused across its tasks."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _normalized_letters(self) -> bytes:
        normalizer = self._tokenizer.normalizer
        letters = string.ascii_letters
        normalized = normalizer.normalize_str(letters) if normalizer else letters
        return bytes.maketrans(
            letters.encode(),
            (letters.lower() if normalized.islower() else letters).encode(),
        )

    @cached_property
    def _is_mark(self) -> bytes:
        """Lookup table of punctuation that starts a new word after a letter, excluding any used in special tokens."""
        special_chars = "".join(self._special_tokens())
        return bytes(
            chr(byte) in string.punctuation and chr(byte) not in special_chars
            for byte in range(256)
        )

    def works_by_words(self) -> bool:
        probe = pa.array([" ".join([_PROBE_TEXT, *self._special_tokens()])])
        return np.array_equal(self.whole(probe)[0], self.by_words(probe)[0])

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full, and return the concatenated ids and per-text offsets."""
        id_lists = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.array(ids, TOKEN_ID_DTYPE) for ids in id_lists]
        ), lengths_to_offsets(list(map(len, id_lists)))

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > REMEMBERED_IDS:
            self._forget()
        words = self._split(texts)
        hashes, word_indices, inverse = unique_with_indices(words.hashes)
        cache_indices = find_in_sorted(self._hashes, hashes)
        entries = np.empty(len(hashes), np.int64)
        entries[cache_indices >= 0] = self._runs[cache_indices[cache_indices >= 0]]
        entries[cache_indices < 0] = self._learn(words, word_indices[cache_indices < 0])
        starts = (entries >> 32).take(inverse)
        lengths = (entries & (2**32 - 1)).take(inverse)
        offsets = lengths_to_offsets(lengths)
        return (
            self._ids.take(
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ),
            offsets[words.offsets],
        )

    def _forget(self) -> None:
        """Reset the cache.

        ``_runs`` has one entry for each of the sorted ``_hashes``: the word's offset into ``_ids`` in the high
        32 bits and its token count in the low 32 bits.
        """
        self._hashes, self._runs, self._ids, self._used = (
            np.zeros(0, np.uint64),
            np.zeros(0, int),
            np.zeros(0, TOKEN_ID_DTYPE),
            0,
        )

    def _special_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _split(self, texts: pa.Array) -> Words:
        words = split_words(texts, _WHITESPACE_TO_SPACE)
        punct_positions = np.flatnonzero(_byte_mask(words.data, self._is_mark))
        split_points = punct_positions[
            _byte_mask(
                np.frombuffer(words.data, np.uint8)[punct_positions - 1].tobytes(),
                _IS_LETTER,
            )
        ]
        word_bounds = words.starts, words.starts + words.lengths
        starts, ends = (
            np.sort(np.append(positions, split_points), kind="stable")
            for positions in word_bounds
        )
        text_offsets = np.append(words.starts, len(words.data))[words.offsets]
        return Words(
            words.data, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def _learn(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Encode and cache the words at ``word_indices``, and return their cache entries."""
        spans = zip(
            words.starts[word_indices].tolist(),
            words.lengths[word_indices].tolist(),
            strict=True,
        )
        ids, offsets = self._encode_each(
            words.data[start : start + length] for start, length in spans
        )
        if (end := self._used + len(ids)) > len(self._ids):
            self._ids = np.concatenate(
                [self._ids[: self._used], np.zeros(end, TOKEN_ID_DTYPE)]
            )
        entries = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        hashes = words.hashes[word_indices]
        self._ids[self._used : end], self._used = ids, end

        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._runs = np.insert(self._runs, insert_positions, entries[order])
        return entries

    def _encode_each(self, words: Iterable[bytes]) -> tuple[list[int], np.ndarray]:
        """Encode each word. Words of ASCII letters go directly to the model, which is about three times faster."""
        ids = []
        offsets = [0]
        model = self._tokenizer.model
        for word in words:
            if word.isalpha():
                ids += [
                    token.id
                    for token in model.tokenize(
                        word.translate(self._normalized_letters).decode()
                    )
                ]
            else:
                ids += self._tokenizer.encode(
                    word.decode(), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        return ids, np.array(offsets)


def _byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(lookup_table), bool)
