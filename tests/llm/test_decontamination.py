"""Tests for winnowing-based decontamination, checked against a brute-force sliding window search."""

import pyarrow as pa
import pytest

from tests.llm.support import DOCS_SCHEMA, random_words, extract_words
from tests.support import assert_rows_equal
from tierwise.llm import decontamination
from tierwise.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tierwise.llm.words import PUNCTUATION_SPLIT_TABLE, split_words

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window_size):
    words = extract_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item_text, WORD_PATTERN))
        for item_id, item_text in items
    ):
        length = min(window_size, len(item_words))
        windows = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + length]) in windows:
                matched_positions.update(range(i, i + length))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(8, 2), WinnowingConfig(9, 12)]
)
def test_finds_all_matching_windows_in_repetitive_text_with_near_matches(
    table, winnowing
):
    items = [
        (item_id, " ".join(random_words(900 + item_id, 5 + 2 * item_id, vocabulary=2)))
        for item_id in range(9)
    ]
    items += [(20, "w0 " * 15), (21, "w1 w1 w0 w1")]
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 70, vocabulary=2)))
        for doc_id in range(200)
    ] + [(200, "w0 " * 40)]
    result_df = find_contamination(
        table(DOCS_SCHEMA, rows).repartition(3), table(ITEMS_SCHEMA, items), winnowing
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, winnowing.window_words))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_winnowing_selects_about_a_third_of_positions_and_covers_every_window():
    positions, _ = winnow(
        split_words(
            pa.array([" ".join(random_words(0, 9_000))]), PUNCTUATION_SPLIT_TABLE
        ),
        10,
        6,
    )
    assert 2_800 < len(positions) < 3_200 and max(positions[1:] - positions[:-1]) == 5


def test_handles_edge_case_documents_and_benchmark_items(table):
    item_words = [f"q{i}" for i in range(14)]
    items = [
        ("a", " ".join(item_words)),
        ("a", " ".join(item_words)),
        (None, "lone"),
        ("b", None),
        ("c", "?!"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " ".join(item_words[:9])),
        (4, " ".join(item_words[9:])),
        (5, "same id, clean"),
        (None, "x"),
    ]
    leaked_text = ",\n".join(item_words[2:12]).upper()
    contaminated_rows = [
        (5, leaked_text),
        (5, leaked_text),
        (None, "a lone word"),
        (6, " ".join(random_words(0, 300_000) + item_words)),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, text_key string, spans int",
        [(*row, "k", None) for row in clean_rows + contaminated_rows],
    )
    benchmark_df = table("item_id string, text string", items)
    result_df = (
        find_contamination(docs, benchmark_df)
        .filter("n_hit > 0")
        .select("doc_id", "spans.start", "n_hit", "item_ids")
    )
    assert_rows_equal(
        result_df,
        [
            (5, [0], 10, ["a"]),
            (5, [0], 10, ["a"]),
            (None, [1], 1, []),
            (6, [300_000], 14, ["a"]),
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df), [(*row, "k", None) for row in clean_rows]
    )


def test_window_shared_by_many_items_is_joined_once(table, monkeypatch):
    captured_dfs = []
    original_hits = decontamination._hits
    shared_text = " ".join(random_words(1, 13))
    monkeypatch.setattr(
        decontamination,
        "_hits",
        lambda *args: captured_dfs.append(original_hits(*args)) or captured_dfs[-1],
    )
    docs = table(
        DOCS_SCHEMA,
        [(doc_id, f"d{doc_id} {shared_text} e{doc_id}") for doc_id in range(100)],
    )
    benchmark_df = table(
        "item_id bigint, text string",
        [(item_id, f"{shared_text} q{item_id}") for item_id in range(300)],
    )
    result_df = (
        find_contamination(docs, benchmark_df).groupBy("n_hit", "item_ids").count()
    )
    assert_rows_equal(result_df, [(13, list(range(300)), 100)])
    assert captured_dfs[0].count() <= 100 * 4 * 4


def test_handles_empty_inputs(table):
    assert_rows_equal(
        drop_contaminated(table(DOCS_SCHEMA, [(1, "a")]), table(ITEMS_SCHEMA, [])),
        [(1, "a")],
    )
    assert (
        find_contamination(
            table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
