"""Tests for byte-level BPE, using the tokenizers library as the reference implementation."""

import json
import os
import random
import tracemalloc
import weakref

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, random_words
from tests.support import assert_rows_equal, get_physical_plan
from tierwise.llm.bpe import (
    ByteLevelBpe,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    pretokenize,
    iter_text_chunks,
)
from tierwise.llm.queries import TOKENIZER_FILE

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
OURS = ByteLevelBpe.from_file(TOKENIZER_PATH)
THEIRS = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "a",
    "the",
    "0",
    "½",
    "=",
    "é",
    "語",
    "😀",
    "\0",
]


def expected_ids(text):
    return THEIRS.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.text()
    | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|end", "\ua7ce"])).map(
        "".join
    )
)
def test_encode_matches_reference_and_round_trips(text):
    ids = OURS.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert OURS.decode(ids).to_pylist() == [text]


def test_pretokenize_matches_reference_across_code_points():
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(code_points), 128):
        text = "".join(
            f"a{chr(code_point)}1{chr(code_point)}!{chr(code_point)}"
            for code_point in code_points[start : start + 128]
        )
        assert pretokenize(text) == [
            text[a:b] for _, (a, b) in THEIRS.pre_tokenizer.pre_tokenize_str(text)
        ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "\r", "\ua7ce"])).map("".join),
    st.integers(1, 5),
)
def test_chunking_preserves_pretokenization(text, chunk_size):
    assert [
        pretoken
        for chunk in iter_text_chunks(text, chunk_size)
        for pretoken in pretokenize(chunk)
    ] == pretokenize(text)


@pytest.mark.parametrize("unit", ["ab ", "abc"], ids=["many pieces", "one piece"])
def test_peak_memory_is_bounded_for_long_text(unit):
    text = unit * 200_000
    OURS.encode(pa.array([unit]))
    tracemalloc.start()
    ids = OURS.encode(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [expected_ids(text)] and peak < 18 * len(text)


def test_encode_matches_reference_for_concatenated_tokens_and_long_runs():
    rng = random.Random(3)
    concatenated = [
        THEIRS.decode(rng.sample(range(50_000), 4)).replace(" ", "")
        for _ in range(3_000)
    ]
    texts = [
        *concatenated,
        *(
            unit * count
            for unit in ("a", "ab", "-", "0", " ")
            for count in (*range(1, 70), 20_001)
        ),
    ]
    assert OURS.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_decode_matches_reference_for_arbitrary_ids():
    rng = random.Random(4)
    id_lists = [[rng.randrange(300) for _ in range(8)] for _ in range(2_000)] + [
        [],
        [50_256, 99_999, 7],
    ]
    assert OURS.decode(pa.array(id_lists)).to_pylist() == THEIRS.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert OURS.decode(pa.array([None, [None, -1, 64]])).to_pylist() == ["", "a"]


def test_token_unreachable_by_merges_is_not_emitted():
    tokens = {byte: bytes([byte]) for byte in range(256)} | {
        256: b"ab",
        257: b"bc",
        258: b"abc",
    }
    tokenizer = ByteLevelBpe(tokens, [(97, 98, 256), (98, 99, 257), (97, 257, 258)], {})
    assert tokenizer.encode(pa.array(["abc", "bcab"])).to_pylist() == [
        [256, 99],
        [257, 256],
    ]


def test_deleting_tokenizer_frees_encoder_without_garbage_collection():
    tokenizer = ByteLevelBpe({byte: bytes([byte]) for byte in range(256)}, [], {})
    tokenizer.encode(pa.array(["some words"]))
    encoder_ref = weakref.ref(tokenizer._encoder)
    del tokenizer
    assert encoder_ref() is None


def test_rejects_unsupported_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(THEIRS.to_str()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelBpe.from_file(tmp_path / "other.json")


def test_edge_case_rows_preserve_columns_and_round_trip_without_shuffle(table):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join(random_words(0, 200_000))),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, token_ids string, `a.b` int",
        [(*row, "stale", 7) for row in rows],
    )
    expected = [
        (doc_id, text, expected_ids(text), 7, text or "") for doc_id, text in rows
    ]
    assert_rows_equal(decode_tokens(encode_texts(docs, OURS), OURS), expected)
    assert_rows_equal(round_trip_df := encode_and_decode(docs, OURS), expected)
    assert (
        "Exchange" not in get_physical_plan(round_trip_df)
        and get_physical_plan(round_trip_df).count("each_piece") == 1
    )
    assert encode_and_decode(table(DOCS_SCHEMA, []), OURS).collect() == []
