"""Tests for word hashing, corpus-wide counts, spans, salted joins and connected components."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_words, extract_words
from tests.support import assert_rows_equal, get_physical_plan, session_settings
from tierwise.llm.blocks import TextBlocks, route
from tierwise.llm.components import connected_components
from tierwise.llm.skew import join_salted
from tierwise.llm.spans import merge_spans, replace_spans
from tierwise.llm.tasks import pieces
from tierwise.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    split_words,
)

FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "7",
    "\0",
    " ",
    "\v",
    "\x1c",
    "\xa0",
    "_",
    ".",
    "abcdefgh",
    "x" * 45,
]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=8,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    patterns = {
        WHITESPACE_SPLIT_TABLE: r"[^\x20\x09-\x0D]+",
        PUNCTUATION_SPLIT_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for split_table, pattern in patterns.items():
        actual = split_words(
            pa.array(["cut off", *texts], pa.string())[1:], split_table
        )
        expected = [extract_words(text, pattern) for text in texts]
        assert actual.counts.tolist() == list(map(len, expected))
        all_words = [word for words in expected for word in words]
        assert (
            len(set(zip(all_words, actual.hashes, strict=True)))
            == len(set(all_words))
            == len(set(actual.hashes))
        )


def test_pieces_cover_all_rows_and_isolate_large_values():
    values = pa.array(["ab", None, "cd", "x" * 9, "", "e"])
    assert list(pieces(values, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(pieces(values[:0], 4)) == []


@pytest.mark.parametrize("routing, hops", [({}, 1), ({"fan_out": 3}, 3)])
def test_each_block_receives_corpus_wide_counts_for_its_keys(table, routing, hops):
    texts = [
        " ".join(random_words(seed, seed % 40, vocabulary=300)) for seed in range(200)
    ] + [None]
    blocks = replace(
        TextBlocks.pack(
            table(DOCS_SCHEMA, enumerate(texts)).repartition(3), block_bytes=500
        ),
        **routing,
    )
    assert len(route(blocks.shards, blocks.fan_out)) == hops

    def count_words(rows):
        return np.unique(
            split_words(rows["text"], WHITESPACE_SPLIT_TABLE).hashes, return_counts=True
        )

    def sum_counts_per_doc(rows, totals, vocab_size):
        words = split_words(rows["text"], WHITESPACE_SPLIT_TABLE)
        sums = np.bincount(
            words.text_of,
            totals[np.unique(words.hashes, return_inverse=True)[1]],
            len(rows),
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "total": sums.astype(np.int64),
                "words": [vocab_size] * len(rows),
            }
        )

    counts = Counter(word for text in texts for word in extract_words(text))
    expected = [
        (doc_id, sum(map(counts.get, extract_words(text))), len(counts))
        for doc_id, text in enumerate(texts)
    ]
    totals_df = blocks.with_corpus_counts(
        count_words,
        sum_counts_per_doc,
        "doc_id long, total long, words long",
        census=len,
    )
    assert_rows_equal(totals_df, expected)
    assert blocks.shards > 10 and "ReusedExchange" in get_physical_plan(totals_df)


def test_multi_hop_aggregation_does_not_overflow_32_bits(table):
    blocks = TextBlocks.pack(
        table(DOCS_SCHEMA, [(doc_id, "word") for doc_id in range(12)]).coalesce(1),
        block_bytes=4,
    )
    totals_df = replace(blocks, shards=4, fan_out=2).with_corpus_counts(
        lambda rows: (np.array([0, 2**64 - 1], np.uint64), np.array([2**32 - 1, 1])),
        lambda rows, totals: pa.table({"totals": [totals]}),
        "totals array<long>",
    )
    assert_rows_equal(totals_df, [([12 * (2**32 - 1), 12],)] * 12)


@pytest.mark.parametrize("blocks", [32, 256, 2_048])
def test_messages_per_sender_and_receiver_do_not_grow_with_corpus_size(blocks):
    """Every block contains every key, so direct routing would require blocks * blocks / 2 messages."""
    fan_out = 16
    keys = np.arange(4_096, dtype=np.uint64) << np.uint64(52)
    keys_by_node = dict.fromkeys(range(blocks), keys)
    for hop in route(blocks // 2, fan_out):
        received_counts, keys_by_receiver = Counter(), {}
        for sender, sender_keys in keys_by_node.items():
            sent = hop.send(
                sender, sender, sender_keys, np.ones(len(sender_keys))
            ).to_pydict()
            end_offsets = np.cumsum(
                [len(message) // hop.record.itemsize for message in sent["message"]]
            )
            assert len(end_offsets) <= fan_out and end_offsets[-1] == len(sender_keys)
            received_counts.update(sent["receiver"])
            keys_by_receiver.update(
                zip(
                    sent["receiver"],
                    np.split(sender_keys, end_offsets[:-1]),
                    strict=True,
                )
            )
        assert (
            max(received_counts.values()) <= 2 * fan_out
            and received_counts.total() <= fan_out * blocks
        )
        keys_by_node = keys_by_receiver
    assert np.array_equal(
        np.concatenate([keys_by_node[shard] for shard in sorted(keys_by_node)]), keys
    )


def test_nested_and_adjacent_spans_are_merged_and_replaced_by_code_point_offset(table):
    spans = [
        {"start": start, "end": end}
        for start, end in [(8, 9), (1, 5), (2, 3), (5, 6), (1, 5)]
    ]
    df = table(
        "text string, spans array<struct<start: long, end: long>>",
        [("😀123456789", spans), ("é", [])],
    )
    assert_rows_equal(
        df.select(replace_spans(F.col("text"), merge_spans(F.col("spans")), "#")),
        [("😀#67#9",), ("é",)],
    )


def test_salted_join_spreads_hot_key_across_partitions_and_matches_plain_join(
    spark, table
):
    skewed_df = spark.range(9_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.nullifzero("id"))
    )
    lookup_df = table("key bigint, value string", [(0, "hot"), (3, "cold")])
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], ["id"], "left")
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
        assert (
            max(
                Counter(
                    joined_df.select(F.spark_partition_id(), "value").collect()
                ).values()
            )
            < 2_000
        )


def test_connected_components_handles_path_and_star_graphs_across_batches(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tierwise.llm.components.BATCHES_AT_ONCE", 1)
    nodes = random.Random(1).sample(range(10_000), 260)
    path, star = nodes[:60], nodes[60:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), leaf) for leaf in star),
        (path[1], path[0]),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components_df = connected_components(table("left bigint, right bigint", edges))
    assert_rows_equal(
        components_df,
        [
            (node, min(group))
            for group in (path, star)
            for node in group
            if node != min(group)
        ],
    )
