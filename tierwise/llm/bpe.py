"""Byte-level BPE using dynamic programming over prefixes instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe, 2023). Each prefix of a pretoken therefore has exactly one valid last token:
of the tokens ending there, found by an Aho-Corasick automaton over the vocabulary, the one that is compatible
with the last token of the preceding prefix. Backtracking through these tokens from the end gives the encoding.

Encoding and decoding are row-wise maps; only the fixed-size tokenizer is broadcast. Each input row, including
duplicates and texts of any length, yields one row with its other columns unchanged. Empty input yields empty output.
"""

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from typing import Any, Self
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.tasks import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    with_computed_columns,
)

PRETOKEN_CACHE_SIZE = 600_000
PAIR_CACHE_SIZE = 400_000
MAX_CACHED_PRETOKEN_LENGTH = 64
CHUNK_CHARS = 2**16

# Byte-level pretokenization regex, parameterized by the letter and digit character classes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

# Letters and digits added after Unicode 16. The tokenizers library splits them like punctuation.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_NEWER_UNICODE_RANGES = "".join(
    re.sub("[0-9A-F]+", lambda match: chr(int(match[0], 16)), hex_range)
    for hex_range in NEWER_CODE_POINTS.split()
)
_NEWER_UNICODE_RE = re.compile(rf"[^\x00-\xff](?<=[{_NEWER_UNICODE_RANGES}])")
_SPLIT_RE = regex.compile(SPLIT_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}"))
_SPLIT_ASCII_RE = re.compile(
    SPLIT_PATTERN.format(letter="A-Za-z", digit="0-9"), re.ASCII
)
_SPLIT_NEWER_UNICODE_RE = regex.compile(
    SPLIT_PATTERN.format(
        letter=rf"[\p{{L}}--[{_NEWER_UNICODE_RANGES}]]",
        digit=rf"[\p{{N}}--[{_NEWER_UNICODE_RANGES}]]",
    ),
    regex.VERSION1,
)
_SAFE_BOUNDARY_RE = re.compile(r"(?<=\S)[ \t\r\n]")


def pretokenize(text: str) -> list[str]:
    """Split text into pretokens, which no token can span, using the fastest regex that is correct for the text."""
    return (
        _SPLIT_ASCII_RE
        if text.isascii()
        else _SPLIT_NEWER_UNICODE_RE if _NEWER_UNICODE_RE.search(text) else _SPLIT_RE
    ).findall(text)


def iter_text_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Yield chunks of just over ``size`` characters, split at pretoken boundaries, to limit pretokens in memory."""
    start = 0
    while boundary := _SAFE_BOUNDARY_RE.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable bytes represent themselves; the rest use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class _BoundedCache(dict):
    """Memoizes a method's results for short keys, clearing the whole cache when it reaches capacity.

    The method is weakly referenced, so a worker that moves on to other tasks frees the cache and its owner immediately.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        super().__init__()
        self._compute = WeakMethod(compute)
        self._capacity = capacity

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        value = self._compute()(key)
        if len(key) <= MAX_CACHED_PRETOKEN_LENGTH:
            self[key] = value
        return value


class ByteLevelBpe:
    """A trained tokenizer: an id-to-bytes vocabulary, (left, right, merged) id triples by rank, and added tokens."""

    def __init__(
        self,
        tokens: dict[int, bytes],
        merges: list[tuple[int, int, int]],
        added_tokens: dict[str, int],
    ):
        self.tokens = tokens
        self.merges = merges
        self.added = added_tokens

    def __reduce__(self) -> tuple:
        """Pickle only the tokenizer definition. Each worker builds its own automaton once."""
        return type(self), (self.tokens, self.merges, self.added)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a Hugging Face tokenizers JSON file, ignoring its truncation, padding and post-processing settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or config["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = model["vocab"]
        symbol_to_byte = _build_symbol_to_byte_map()
        added_ids = {token["content"]: token["id"] for token in added_tokens}
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        tokens = {
            token: bytes(map(symbol_to_byte.get, text))
            for text, token in vocab.items()
            if text not in added_ids
        }
        return cls(
            tokens,
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            added_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added-token strings map to their own ids; null gives an empty list."""
        encoded = [self._encoder.encode_text(text or "") for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(
            ids, [len(id_bytes) // ids.itemsize for id_bytes in encoded]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to text. Null lists and unknown ids decode to ""; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, offsets = flatten_bytes(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _encoder(self) -> "_PrefixEncoder":
        return _PrefixEncoder(self)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        id_to_bytes = self.tokens | {
            token: text.encode() for text, token in self.added.items()
        }
        return pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )


class _PrefixEncoder:
    """Encodes text to packed 32-bit ids. Results are cached for pretokens and token pairs, since both repeat often."""

    def __init__(self, tokenizer: ByteLevelBpe):
        self._merge_rank = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(tokenizer.merges)
        }
        self._origin = {
            token: (-1, token, token)
            for token, token_bytes in tokenizer.tokens.items()
            if len(token_bytes) == 1
        }
        if len(self._origin) != 256:
            raise ValueError(
                "A byte-level tokenizer needs a token for each of the 256 bytes."
            )
        for rank, (left, right, merged) in enumerate(tokenizer.merges):
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart((left, right), until=rank)
            ):
                self._origin.setdefault(merged, (rank, left, right))

        self._suffix_matches = ahocorasick.Automaton()
        for token in self._origin:
            token_bytes = tokenizer.tokens[token]
            self._suffix_matches.add_word(
                token_bytes.decode("latin-1"), (token, len(token_bytes))
            )
        self._suffix_matches.make_automaton()

        self._added = {
            text: array("i", [token]).tobytes()
            for text, token in tokenizer.added.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._compatible = _BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._encoded = _BoundedCache(self._encode_piece, PRETOKEN_CACHE_SIZE)

    def encode_text(self, text: str) -> bytes:
        return b"".join(
            self._added.get(part) or self._encode_plain(part)
            for part in self._around_added.split(text)
        )

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(
            b"".join(map(self._encoded.__getitem__, pretokenize(chunk)))
            for chunk in iter_text_chunks(text)
        )

    def _encode_piece(self, pretoken: str) -> bytes:
        """Encode one pretoken. ``last_token[i]`` is the last (token, length) of the prefix ending at byte ``i``.

        The tuples are shared with the automaton, so the table costs only one pointer per byte.
        """
        data = pretoken.encode().decode("latin-1")
        compatible = self._compatible
        last_token: list[Any] = [None] * len(data)
        for end, match in self._suffix_matches.iter(data):
            if last_token[end] is None:
                token, length = match
                if end < length or compatible[last_token[end - length][0], token]:
                    last_token[end] = match
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            token, length = last_token[end]
            ids.append(token)
            end -= length
        return ids[::-1].tobytes()

    def _stay_apart(self, pair: tuple[int, int], until: float = math.inf) -> bool:
        """Return whether no merge ranked below ``until`` would cross the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. At each step, the two tokens at the boundary must
        not have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        left, right = pair
        while self._merge_rank.get((left, right), math.inf) >= until:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False


def encode_texts(docs_df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add or replace ``token_ids`` by encoding ``text`` without truncation. Null or empty text gives an empty array."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    text = F.make_valid_utf8("text")
    return with_computed_columns(
        docs_df,
        text,
        lambda texts: [tokenizer_bc.value.encode(texts)],
        "token_ids array<int>",
    )


def decode_tokens(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``, including added tokens. Null decodes to ""."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        F.col("token_ids"),
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded string",
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Apply ``encode_texts`` and then ``decode_tokens`` in a single pass through the Python worker."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)]

    return with_computed_columns(
        docs_df,
        F.make_valid_utf8("text"),
        round_trip,
        "token_ids array<int>, decoded string",
    )
