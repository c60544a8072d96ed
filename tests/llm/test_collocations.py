"""Tests for frequent phrase and collocation mining, checked against brute-force phrase counts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_words, extract_words
from tests.support import assert_rows_equal
from tierwise.llm import collocations
from tierwise.llm.collocations import mine_collocations, top_collocations
from tierwise.llm.phrases import PhraseCountConfig, frequent_phrases
from tierwise.sources.files import ScratchSpace

DOCS_SCHEMA = "lang string, text string"


def brute_force_phrase_counts(rows, config):
    counts = Counter()
    for group, text in rows:
        for words in (
            extract_words(segment, "[^ \t]+")
            for segment in re.split("[.,;:!?\n-\r]", text or "")
        ):
            counts[group or "", ()] += len(words)
            for size in range(1, config.max_words + 1):
                counts.update(
                    (group or "", tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return {key: count for key, count in counts.items() if count >= config.min_count}


def reference_collocations(counts, subsuming_percent):
    for (group, words), count in counts.items():
        phrase, total = " ".join(words), counts[group, ()]
        superphrase_counts = (
            freq
            for (other_group, other), freq in counts.items()
            if other_group == group
            and other != words
            and f" {phrase} " in f" {' '.join(other)} "
        )
        if len(words) > 1 and not any(
            100 * freq >= subsuming_percent * count for freq in superphrase_counts
        ):
            split_counts = [
                (counts[group, words[:i]], counts[group, words[i:]])
                for i in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
            )
            yield group, phrase, count, left, right, total, 1000 * count * total // (
                left * right
            )


def make_edge_case_corpus():
    rows = [
        (
            ("en", "de", None)[seed % 3],
            " ".join(random_words(seed, seed % 50, vocabulary=4)),
        )
        for seed in range(90)
    ]
    rows += [("en", "One two\tTHREE  four; x y\vz É\xa0é é")] * 5 + [
        ("de", "One two three four")
    ] * 4
    return [
        *rows,
        ("en", None),
        ("", ""),
        ("fr", "?!"),
        ("es", "la " * 7),
        ("it", f"{'x' * 999} " * 6),
    ]


@pytest.mark.parametrize(
    "counting",
    [PhraseCountConfig(5, 4, shards=2), PhraseCountConfig(5, 4, shards=3, cells=61)],
)
def test_counts_are_exact_despite_hash_collisions(table, counting):
    docs = table(DOCS_SCHEMA, make_edge_case_corpus()).withColumns(
        dict.fromkeys(["shard", "seed", "group", "key"], F.lit("x"))
    )
    counts = brute_force_phrase_counts(make_edge_case_corpus(), counting)
    expected = [
        (group, " ".join(words), len(words), count)
        for (group, words), count in counts.items()
    ]
    assert_rows_equal(
        frequent_phrases(docs.coalesce(2), F.col("lang"), counting), expected
    )


def test_counts_phrase_lengths_in_same_pass_and_prunes_rare_prefixes(
    table, monkeypatch
):
    snapshots = []
    original_replace = ScratchSpace.replace

    def spy_replace(scratch, df):
        counters_df = original_replace(scratch, df)
        snapshots.append(
            sorted(
                map(
                    tuple, counters_df.groupBy("n_words", "activated").count().collect()
                )
            )
        )
        return counters_df

    monkeypatch.setattr(ScratchSpace, "replace", spy_replace)
    rows = [("en", "a b c. " * 100_000 + f"rare{i} a") for i in range(3)]
    phrases_df = frequent_phrases(
        table(DOCS_SCHEMA, rows).coalesce(1),
        F.col("lang"),
        PhraseCountConfig(10, 3, shards=3),
    )
    assert (
        snapshots[2] == [(0, 0, 1), (1, 0, 3), (2, 1, 2), (3, 2, 1)]
        and len(snapshots) == 5
    )
    assert phrases_df.filter("phrase = 'a b c'").first()["count"] == 300_000


@pytest.mark.parametrize(("percent", "factor"), [(100, 1), (30, 10**11 + 3)])
def test_scores_and_ranks_are_exact_beyond_64_bits(table, monkeypatch, percent, factor):
    counts = {
        key: count * factor
        for key, count in brute_force_phrase_counts(
            make_edge_case_corpus(), PhraseCountConfig(5, 4)
        ).items()
    }
    rows = [
        (group, " ".join(words), len(words), count)
        for (group, words), count in counts.items()
    ]
    phrases_df = table("group string, phrase string, n_words byte, count long", rows)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: phrases_df)
    ranks, expected = Counter(), []
    for row in sorted(
        reference_collocations(counts, percent),
        key=lambda row: (-row[-1], -row[2], row[1].encode()),
    ):
        ranks[row[0]] += 1
        expected += [(*row, ranks[row[0]])] * (ranks[row[0]] <= 40)
    assert_rows_equal(
        top_collocations(
            mine_collocations(phrases_df, F.lit(""), subsuming_percent=percent), 40
        ),
        expected,
    )


def test_empty_input_returns_no_rows(table):
    assert (
        top_collocations(
            mine_collocations(table(DOCS_SCHEMA, []), F.col("lang")), 5
        ).collect()
        == []
    )
