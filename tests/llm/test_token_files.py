"""Tests for Huffman coding (against brute force), token IDs (against `tokenizers`) and token file round trips."""

import itertools
import os
import random
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_rows_equal
from tierwise.llm.huffman import HuffmanCode, compute_code_lengths
from tierwise.llm.token_files import (
    MANIFEST_FILE,
    TokenFileLayout,
    TokenFile,
    TokenFileError,
    read_token_files,
    write_token_files,
)
from tierwise.llm.token_ids import _CachingEncoder, pack_ids, tokenize, unpack_ids

WORDS, BYTES = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENS_SCHEMA = "doc_id bigint, token_ids array<int>"

load_reference_tokenizer = cache(lambda path: Tokenizer.from_file(str(path)))
load_word_encoder = cache(lambda: _CachingEncoder(WORDS.read_text()))


def library_ids(text, path=WORDS):
    return (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 3, 5, 8, 13, 100, 2**40]), max_size=8),
    st.integers(3, 5),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts, np.int64), max_bits).tolist()
    nonzero_counts = sorted(filter(None, counts))[::-1]

    def is_prefix_code(lengths):
        return sum(Fraction(1, 2**length) for length in lengths if length) <= 1

    codes = filter(
        is_prefix_code,
        itertools.combinations_with_replacement(
            range(1, max_bits + 1), len(nonzero_counts)
        ),
    )
    assert np.dot(lengths, counts) == min(
        np.dot(code, nonzero_counts) for code in codes
    )
    assert (
        is_prefix_code(lengths)
        and max(lengths, default=0) <= max_bits
        and [*map(bool, lengths)] == [*map(bool, counts)]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=5),
    st.sampled_from([5, 24]),
)
def test_encoding_is_canonical_and_decodes_from_any_token_offset(sequences, max_bits):
    lengths = compute_code_lengths(2 ** np.arange(30), max_bits)
    codewords = {}
    next_code = 0
    prev_length = 0
    for length, token in sorted(zip(lengths.tolist(), range(30), strict=True)):
        next_code = next_code << (length - prev_length)
        prev_length = length
        codewords[token], next_code = f"{next_code:0{length}b}", next_code + 1
    bitstreams = ["".join(map(codewords.get, sequence)) for sequence in sequences]

    code = HuffmanCode(lengths)
    ids = np.array(sum(sequences, []), np.uint32)
    sizes = np.array(list(map(len, sequences)), int)
    data, byte_offsets, bit_offsets = code.encode(ids, sizes)
    assert "".join(f"{byte:08b}" for byte in data) == "".join(
        bits + "0" * (-len(bits) % 8) for bits in bitstreams
    )
    assert code.decode(data, 8 * byte_offsets[:-1], sizes).tolist() == ids.tolist()
    absolute_bit_offsets = bit_offsets + np.repeat(8 * byte_offsets[:-1], sizes)
    assert (
        code.decode(data, absolute_bit_offsets[::-1], np.ones(len(ids), int)).tolist()
        == ids[::-1].tolist()
    )


FRAGMENTS = [
    *" \t\n\v\f\r\0\x1c\x85\xa0 ́aAÉİΣς7.'",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "가",
    "ᆨ",
    "😀",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tierwise.llm.token_ids.REMEMBERED_IDS", 300)
        ids, offsets = load_word_encoder().by_words(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize(("path", "by_words"), [(WORDS, True), (BYTES, False)])
def test_tokenize_preserves_edge_case_rows(table, path, by_words):
    rows = [
        (1, None),
        (2, ""),
        (None, " Two\nWORDS "),
        (3, "same"),
        (3, "same"),
        (4, "long text " * 150_000),
    ]
    tokens_df = tokenize(
        table(DOCS_SCHEMA, rows).withColumn("ids", F.lit(0)).coalesce(1),
        str(path),
        1,
        by_words,
    )
    assert_rows_equal(
        unpack_ids(tokens_df).select("doc_id", "token_ids"),
        [(doc_id, [*library_ids(text, path), 1]) for doc_id, text in rows],
    )


def test_by_words_rejects_whitespace_preserving_tokenizer(table):
    with pytest.raises(ValueError, match="white space"):
        tokenize(table(DOCS_SCHEMA, []), str(BYTES), by_words=True)


@pytest.mark.usefixtures("small_groups_sliced")
def test_token_files_store_all_documents_in_order_and_support_random_access(
    spark, table, tmp_path
):
    rng = random.Random(3)
    folder = tmp_path / "tokens"
    rows = [
        (n - 9, [int(rng.paretovariate(0.7)) % 900 for _ in range(rng.randrange(40))])
        for n in range(400)
    ]
    rows += [
        (500, None),
        (501, [70_000] * 3),
        (501, [70_000] * 3),
        (2**62, [5, 6] * 200_000),
        (None, [1]),
    ]
    tokens_df = pack_ids(table(TOKENS_SCHEMA, rng.sample(rows, len(rows)))).withColumns(
        {"row": F.lit(0), "task": F.lit("x")}
    )
    write_token_files(
        tokens_df,
        str(folder),
        TokenFileLayout(max_bits=10, block_ids=16, file_bytes=1_000),
    )

    start_offsets = itertools.accumulate((len(ids or []) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids or []), ids or [])
        for (doc_id, ids), start in zip(rows, start_offsets, strict=False)
    ]
    assert_rows_equal(
        unpack_ids(read_token_files(spark, str(folder))).drop("ids"), expected
    )
    paths = sorted(folder.glob("part-*"))
    all_tokens = [token for *_, ids in expected for token in ids]
    files = [TokenFile(path.read_bytes()) for path in paths]
    assert (
        len({path.name[:10] for path in paths}) > 3
        and files[0].code.lengths.max() == 10
    )
    assert [file.bounds[0] for file in files[1:]] == [
        file.bounds[-1] for file in files[:-1]
    ]
    for file in files:
        start, stop = sorted(
            rng.randint(file.bounds[0], file.bounds[-1]) for _ in range(2)
        )
        assert file.ids(start, stop).tolist() == all_tokens[start:stop]

    # Simulate a corrupt file, then missing files.
    with pytest.raises(TokenFileError, match="damaged"):
        TokenFile(paths[0].read_bytes()[:60] + b"\xff" + paths[0].read_bytes()[61:])
    for missing_path, message in (
        (paths[1], "does not hold"),
        (folder / MANIFEST_FILE, "no manifest"),
    ):
        missing_path.unlink()
        with pytest.raises(TokenFileError, match=message):
            read_token_files(spark, str(folder))


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [7, 7, 7])]])
def test_round_trips_empty_input_empty_document_and_single_distinct_token(
    spark, table, tmp_path, rows
):
    write_token_files(pack_ids(table(TOKENS_SCHEMA, rows)), f"{tmp_path}/tokens")
    assert_rows_equal(
        unpack_ids(read_token_files(spark, f"{tmp_path}/tokens")).select(
            "doc_id", "token_ids"
        ),
        rows,
    )
