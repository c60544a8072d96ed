"""Tests for the filter audit, checked against applying the filters sequentially."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal
from tierwise.llm.filter_audit import (
    audit_document_filters,
    audit_filters,
    count_survivors_by_subset,
)
from tierwise.llm.queries_sql import FILTER_INTERACTIONS

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int, toxic int"


@given(st.dictionaries(st.integers(0, 63), st.integers(0, 2**50), min_size=1))
def test_counts_survivors_for_every_filter_subset(counts_by_mask):
    survivor_counts = count_survivors_by_subset(
        np.array(list(counts_by_mask)),
        np.array(list(counts_by_mask.values()))[:, None],
        6,
    )
    assert survivor_counts[:, 0].tolist() == [
        sum(n for mask, n in counts_by_mask.items() if not mask & active)
        for active in range(64)
    ]


def test_custom_filter_orders_match_brute_force(spark):
    divisors = {"two": 2, "three": 3, "four": 4}
    numbers = range(100)

    def get_removed(order, step):
        return [
            n
            for n in numbers
            if [n % divisors[name] == 0 for name in order[:step]]
            == [0] * (step - 1) + [1]
        ]

    expected = []
    for order in (orders := [("four", "two", "three"), ("two", "four")]):
        for step, name in enumerate(order, 1):
            removed, other_filters = get_removed(order, step), [
                other for other in divisors if other != name
            ]
            n_kept = len(numbers) - sum(
                len(get_removed(order, i + 1)) for i in range(step)
            )
            shapley = sum(
                len(get_removed(perm, perm.index(name) + 1))
                for perm in itertools.permutations(divisors)
            )
            counts = (
                n_kept,
                len(removed),
                len(get_removed([name], 1)) - len(removed),
                len(get_removed([*other_filters, name], 3)),
            )
            expected.append(
                (
                    None,
                    ",".join(order),
                    step,
                    *counts,
                    sum(n > 90 for n in removed),
                    shapley,
                )
            )
    fail_conditions = {
        name: F.when(F.col("id") % divisor == 0, True)
        for name, divisor in divisors.items()
    }
    assert_rows_equal(
        audit_filters(
            spark.range(100),
            fail_conditions,
            F.lit(None),
            {"high": F.col("id") > 90},
            1,
            orders,
        ),
        expected,
    )
    with pytest.raises(ValueError, match="Name the ones"):
        audit_filters(spark.range(1), dict.fromkeys("ABCDEFGH", F.lit(True)), F.lit(""))


def test_threshold_boundaries_and_edge_case_rows_match_sql(table, tmp_path):
    def make_text(n_words, n_distinct):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    texts = [
        make_text(99, 99),
        make_text(100, 80),
        make_text(100, 79),
        make_text(100, 79) + "\vW1\fW2",
        make_text(300_000, 250_000),
    ]
    texts += ["A" + "😀" * 9, "A" + "É" * 8, "a\xa0b|", None, "", make_text(100, 80)]
    rows = [
        (doc_id, text, ("en", None, "")[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[1],
        (1, "another text", "de"),
        (None, texts[1], "de"),
        (None, "no id", "de"),
        (None, "no id", "de"),
    ]
    conflicting_columns = "A E count mask part digest words quality".split()
    docs = table(DOCS, rows).withColumns(dict.fromkeys(conflicting_columns, F.lit("x")))
    labels_df = table(
        LABELS,
        [(0, 1, 1), (0, 1, 0), (2, None, 1), (9, 1, None), (None, 1, 1), (77, 1, 1)],
    )
    table(DOCS, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_matches_sql(
        audit_document_filters(docs, labels_df), FILTER_INTERACTIONS, str(tmp_path)
    )
    assert audit_document_filters(table(DOCS, []), table(LABELS, [])).collect() == []
