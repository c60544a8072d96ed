"""Tests for the backoff n-gram automaton, checked against a recursive reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_words, extract_words
from tests.support import assert_rows_equal
from tierwise.llm.language_model import Smoothing, score_with_backoff_model

START, END = object(), object()


class ReferenceLanguageModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.grams = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams_of(text)):
            for start in range(len(ngram)):
                self.grams[ngram[start:]] += 1
                self.contexts[ngram[start:-1]] += 1
        self.vocabulary = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def grams_of(self, text):
        tokens = (START, *extract_words(text), END)
        return [
            tokens[max(end - self.smoothing.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        pseudocount = self.smoothing.added
        if len(ngram) == 1:
            return (self.grams[ngram] + pseudocount) / (
                context_count + pseudocount * (len(self.vocabulary) + 1)
            )
        prior = self.smoothing.strength * max(context_count, 1) ** self.smoothing.growth
        return (self.grams[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def figures(self, text):
        ngrams = self.grams_of(text)
        scores = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.grams for ngram in ngrams),
            self.contexts[()],
            *scores,
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_lanes(table, order):
    rows = [
        (
            doc_id,
            " ".join(random_words(doc_id % 90, 3 * doc_id, vocabulary=5 + doc_id % 90)),
        )
        for doc_id in range(120)
    ]
    rows += [
        (201, None),
        (202, ""),
        (None, "no id w1"),
        (203, "W1\tw2 É"),
        (203, "W1\tw2 É"),
    ]
    rows += [(204, " ".join(random_words(0, 20_000)))]
    held_out = {doc_id: doc_id is None or doc_id % 4 == 0 for doc_id, _ in rows}
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if not held_out[doc_id]], Smoothing(order)
    )
    docs = (
        table(DOCS_SCHEMA, rows).withColumn("held_out", F.lit("clash")).repartition(3)
    )
    scored_df = score_with_backoff_model(
        docs, F.col("doc_id") % 4 == 0, Smoothing(order), block_bytes=5_000
    )
    expected = [
        (doc_id, held_out[doc_id], *reference.figures(text)) for doc_id, text in rows
    ]
    assert_rows_equal(scored_df.drop("n_backoffs", "perplexity"), expected)
    context = reference.grams_of(rows[9][1])[5][:-1]
    assert sum(
        reference.probability((*context, token))
        for token in [*reference.vocabulary, "new"]
    ) == pytest.approx(1)


def test_unseen_word_order_backs_off_and_scores_lower(table):
    rows = [(0, "a b c d"), (1, "d c b a")] + [
        (doc_id, "a b c d") for doc_id in range(2, 500)
    ]
    scored_df = score_with_backoff_model(
        table(DOCS_SCHEMA, rows), F.col("doc_id") < 2, Smoothing(order=3)
    )
    fluent, shuffled = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert (fluent.n_backoffs, shuffled.n_backoffs) == (0, 5)
    assert (
        shuffled.score < shuffled.unigram_score == fluent.unigram_score < fluent.score
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(table, rows):
    scored_df = score_with_backoff_model(table(DOCS_SCHEMA, rows), F.lit(True))
    assert_rows_equal(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0, 0, 1.0)] * len(rows))
