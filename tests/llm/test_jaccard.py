"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_words, extract_words
from tests.support import assert_rows_equal
from tierwise.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from tierwise.runtime import materialize


def brute_force_jaccard_join(rows, config):
    """Return the links between distinct shingle sets, and each row's id, shingle count and component id."""
    shingle_size = config.shingle_words
    shingle_sets = []
    set_ids = {}
    for doc_id, text in sorted(rows):
        words = extract_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            frozenset(tuple(words[i : i + shingle_size]) for i in starts)
        )
        set_ids.setdefault(shingle_sets[-1], doc_id)
    links = [
        (
            set_ids[left],
            set_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in itertools.combinations(filter(None, set_ids), 2)
        if Fraction(len(left & right), len(left | right))
        >= Fraction(str(config.threshold))
    ]
    component_ids = {set_id: set_id for set_id in set_ids.values()}
    for left_id, right_id, *_ in links:
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = {
            set_id: low if label == high else label
            for set_id, label in component_ids.items()
        }
    rows_with_shingles = zip(sorted(rows), shingle_sets, strict=True)
    return links, [
        (
            doc_id,
            len(shingles),
            component_ids[set_ids[shingles]] if shingles else doc_id,
        )
        for (doc_id, _), shingles in rows_with_shingles
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng.randrange(40), rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.5, pivots=(3, 5, 8, 13, 21))],
)
def test_links_and_groups_match_brute_force(table, monkeypatch, similarity):
    """Cover clusters near the threshold, a transitive chain, a shared passage, duplicates and a tiny vocabulary."""
    monkeypatch.setattr("tierwise.llm.jaccard.TILE_SETS", 8)
    if similarity.threshold < 0.85:
        monkeypatch.setattr("tierwise.llm.skew.MAX_LOOKUP_ROWS", 0)
    rng = random.Random(7)
    texts = [
        apply_random_edits(
            random_words(cluster, 30 + 25 * cluster), rng, rng.randrange(5)
        )
        for cluster in range(6)
        for _ in range(30)
    ]
    texts += [random_words(50, 400)[start : start + 100] for start in range(0, 300, 6)]
    texts += [random_words(51, 60) + random_words(100 + i, i) for i in range(30)]
    texts += [random_words(i, i % 9, vocabulary=2) for i in range(80)]
    rows = list(
        zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts), strict=True)
    )
    join = JaccardJoin(
        table(DOCS_SCHEMA, rows).repartition(3), similarity, block_bytes=8_000
    )
    expected_links, expected_groups = brute_force_jaccard_join(rows, similarity)
    assert_rows_equal(join.links(), expected_links)
    assert_rows_equal(
        join.groups().select("doc_id", "n_shingles", "component_id"), expected_groups
    )
    assert {row.set_id for row in join.members().collect()} >= {
        set_id for link in expected_links for set_id in link[:2]
    }


def test_links_pair_at_threshold_but_not_just_below(table):
    words = [str(i) for i in range(400)]
    texts = words[:20], words[:17], words[100:300], words[100:269]
    join = JaccardJoin(
        table(DOCS_SCHEMA, enumerate(map(" ".join, texts))), SimilarityConfig(1, 0.85)
    )
    assert_rows_equal(join.links(), [(0, 1, 17, 0.85)])


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(table, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.rows.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    base_words = random_words(1, 200)
    rows = [
        (n, " ".join([*base_words[: n % 200], f"own{n}", *base_words[n % 200 + 1 :]]))
        for n in range(1_500)
    ]
    assert_rows_equal(
        JaccardJoin(table(DOCS_SCHEMA, rows)).groups().groupBy("component_id").count(),
        [(0, 1_500)],
    )
    assert sum(pair_counts) <= 3 * len(rows)


def test_templated_documents_below_threshold_produce_no_candidates(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "tierwise.llm.jaccard.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    template = " own%1$d ".join(" ".join(random_words(seed, 25)) for seed in range(4))
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.format_string(template, "id").alias("text")
    )
    assert_rows_equal(
        JaccardJoin(docs, SimilarityConfig(4, 0.85))
        .groups()
        .groupBy("component_size")
        .count(),
        [(1, 20_000)],
    )
    assert [df.count() for df in materialized_dfs if "parity" in df.columns] == [0]


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(table):
    long_doc_words = random_words(2, 250_000, vocabulary=10**6)
    expected_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "same"),
        (5, "other"),
        (None, "no id"),
    ]
    expected_rows += [
        (9, "named"),
        (10, " ".join(long_doc_words)),
        (12, "É"),
        (13, "é"),
    ]
    duplicate_rows = [
        (6, "two\tWORDS"),
        (5, "same"),
        (None, "no id"),
        (None, "named"),
        (11, " ".join(long_doc_words[9_000:])),
    ]
    schema = f"{DOCS_SCHEMA}, text_key string, _doc_id string, row string"
    docs = table(
        schema, [(*row, "a", "b", None) for row in duplicate_rows + expected_rows]
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, "a", "b", None) for row in expected_rows]
    )


def test_empty_input_returns_no_rows(table):
    assert (
        drop_near_duplicates(
            table(DOCS_SCHEMA, []).withColumn("lang", F.lit("en"))
        ).collect()
        == []
    )
