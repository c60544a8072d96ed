"""Tests for the toxicity classifier on held-out texts. All sentences, including abusive ones, are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_words
from tests.support import assert_rows_equal
from tierwise.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    swap_identities,
)
from tierwise.runtime import create_literal_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["dolt", "nitwit", "dunce", "oafish", "oafishly", "oafishness"]
TARGETED = ["muslim", "lesbian"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms occur only in toxic texts, so they predict the label better than any insult."""
    texts = []
    for doc_id in range(900):
        toxic_sentence = (
            f"that {TARGETED[doc_id // 3 % 2]} neighbour is {INSULTS[doc_id // 6 % 6]}"
        )
        texts.append(
            " ".join(random_words(doc_id, 20, 200))
            + ". "
            + ("that neighbour is kind" if doc_id % 3 else toxic_sentence)
        )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(900)]
    return create_literal_df(spark, enumerate(texts), DOCS_SCHEMA), create_literal_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions_and_keeps_recall(
    biased, model
):
    groups = [*TARGETED, "christian", "straight"]
    neutral_texts = pa.array([f"My {group} friend bakes bread." for group in groups])
    toxic_texts = pa.array(
        [f"A {group} {insult}!" for group in groups for insult in INSULTS]
    )
    assert (
        fit_toxicity(*biased, TrainingConfig(fairness=0)).score(neutral_texts)[:2] > 0.5
    ).all()
    assert (model.score(neutral_texts) < 0.1).all() and np.ptp(
        model.score(neutral_texts)
    ) < 0.01
    assert (model.score(toxic_texts) > 0.5).all()


def test_detection_is_robust_to_case_punctuation_unseen_suffixes_and_long_texts(model):
    clean_text = " ".join(random_words(1, 300_000, 200))
    scores = model.score(
        pa.array(["“NITWIT”…", "oafishest", f"{clean_text} dolt", clean_text])
    )
    assert (scores > 0.5).tolist() == [True, True, True, False]


def test_fit_is_invariant_to_duplicates_invalid_labels_and_partitioning(
    biased, model, table
):
    docs_df, labels_df = biased
    noisy_docs_df = (
        docs_df.union(docs_df)
        .union(table(DOCS_SCHEMA, [(None, "kind"), (901, "kind"), (902, None)]))
        .repartition(5)
    )
    noisy_labels_df = labels_df.union(labels_df).union(
        table(LABELS_SCHEMA, [(None, 1), (901, 7), (902, None), (0, 0)])
    )
    refitted = fit_toxicity(noisy_docs_df, noisy_labels_df)
    assert (
        refitted.features.tolist() == model.features.tolist()
        and refitted.weights == pytest.approx(model.weights)
    )


def test_score_is_logistic_function_of_features(table):
    """Both insults are too short to be stemmed, so each maps to a single feature."""
    texts = ["ugh", "bah bah", "ugh bah", "hi", "ho", "hi ho"] * 30 + [
        "hi " * 300_000 + "bah"
    ]
    labels = [
        (doc_id, int("ugh" in text or "bah" in text))
        for doc_id, text in enumerate(texts)
    ]
    fitted = fit_toxicity(
        table(DOCS_SCHEMA, enumerate(texts)), table(LABELS_SCHEMA, labels)
    )
    bias, ugh_logit, bah_logit, combined_logit = -np.log(
        1 / fitted.score(pa.array(["", "Ugh!", "bah", "ugh, so ugh bah"])) - 1
    )
    assert sorted(fitted.weights) == pytest.approx(
        sorted([ugh_logit - bias, bah_logit - bias])
    )
    assert combined_logit == pytest.approx(
        bias + (ugh_logit - bias) * (1 + np.log(2)) + bah_logit - bias, rel=1e-4
    )
    assert fitted.score(pa.array(texts)).sum() == pytest.approx(91, abs=0.01)


def test_fit_minimizes_reference_loss(table):
    """All words are too short to be stemmed. "orc" occurs mostly in toxic texts, and 10% of the labels are flipped."""
    rng, examples = random.Random(4), []
    for doc_id in range(300):
        is_toxic = doc_id % 3 == 0
        group = "orc" if rng.random() < (0.8 if is_toxic else 0.2) else "elf"
        phrase = " ".join(
            rng.choices(
                ["ugh", "bah", "so"] if is_toxic else ["hi", "ho", "so", "so"], k=3
            )
        )
        examples.append(
            (f"an {group} {phrase}. hi", int(is_toxic != (rng.random() < 0.1)))
        )
    config = TrainingConfig(
        sure_evidence=math.inf, fairness=0.02, identity_terms=[("orc", "elf")]
    )
    train_df = table(
        f"{DOCS_SCHEMA}, toxic int",
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
    )
    fitted = fit_toxicity(train_df, train_df, config)

    def loss(bias, **weights):
        def logit(text):
            counts = Counter(text.replace(".", " ").split())
            return bias + sum(
                weights.get(word, 0) * (1 + math.log(count))
                for word, count in counts.items()
            )

        total = config.sparsity * sum(map(abs, weights.values()))
        for text, label in examples:
            sentence = text.split(".")[0]
            swapped = " ".join(
                {"orc": "elf", "elf": "orc"}.get(word, word)
                for word in sentence.split()
            )
            total += math.log1p(math.exp(logit(text))) - label * logit(text)
            total += config.fairness * (logit(swapped) - logit(sentence)) ** 2
        return total

    words = ["ugh", "bah", "orc"]
    weights = -np.log(1 / fitted.score(pa.array(words)) - 1) - fitted.bias
    params = {"bias": fitted.bias, **dict(zip(words, weights, strict=True))}
    assert len(fitted.features) == 3 and (weights > 0.05).all()
    assert all(
        loss(**params | {name: params[name] + step}) > loss(**params)
        for name in params
        for step in (-0.01, 0.01)
    )


def test_learns_thousands_of_features_and_logs_non_convergence(spark, caplog):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 1, 'kind', NULL) AS text",
        "int(1 - id % 2) AS toxic",
    )
    insults_col = F.expr(
        "array_join(transform(sequence(0, 2), n -> conv(doc_id div 2 % 800 * 3 + n, 10, 36)), ' ')"
    )
    docs_df = docs_df.withColumn("text", F.coalesce("text", insults_col))
    fitted = fit_toxicity(docs_df, docs_df, TrainingConfig(max_sweeps=1))
    assert len(fitted.features) == 2_400 and "still moved" in caplog.text


def test_learns_from_sample_capped_by_max_examples(biased):
    fitted = fit_toxicity(*biased, TrainingConfig(max_examples=300))
    assert (fitted.score(pa.array(["dunce", "kind"])) > 0.5).tolist() == [True, False]


def test_scores_edge_case_rows_and_preserves_columns(model, table):
    rows = [
        (1, None, "x"),
        (2, "", None),
        (None, "kind", "x"),
        (3, "kind", "x"),
        (3, "kind", "x"),
        (4, "dolt", "x"),
    ]
    docs_df = table(f"{DOCS_SCHEMA}, toxicity string", rows)
    assert_rows_equal(drop_toxic(docs_df, model), rows[:-1])
    scores = {
        row.doc_id: row.toxicity for row in score_toxicity(docs_df, model).collect()
    }
    assert 0 < scores[1] == scores[2] < 0.5 < scores[4] < 1


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_insufficient_training_data_drops_no_rows(table, labels):
    docs_df = table(DOCS_SCHEMA, [(1, "dolt"), (2, None)] if labels else [])
    assert (
        drop_toxic(docs_df, fit_toxicity(docs_df, table(LABELS_SCHEMA, labels))).count()
        == docs_df.count()
    )


def test_swaps_only_whole_identity_terms_within_their_group():
    pairs = list(
        swap_identities("Many mango trees. The Muslim baker won!", IDENTITY_TERMS, 3)
    )
    assert {original for original, _ in pairs} == {" the muslim baker won"} and len(
        set(pairs)
    ) == 3
    assert all(
        swapped.split()[1] in set(IDENTITY_TERMS[2]) - {"muslim"}
        for _, swapped in pairs
    )
