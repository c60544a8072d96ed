"""A toxicity classifier trained with counterfactual logit pairing on identity terms (Garg et al., AIES 2019).

Labelled data mention some groups mostly in abusive text, so an unconstrained classifier learns to flag the
mention itself. Here each labelled sentence that contains an identity term is paired with copies that use other
terms, and the squared logit difference is added to the loss. The score then has to come from the abusive language.

The model is a sparse logistic regression on words and word stems, with feature values of 1 + ln(count). Its
weights are non-negative, so adding harmless text cannot mask an insult.
"""

import logging
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    join_documents,
    unique_column_name,
)
from tierwise.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_text_chunks,
    lengths_to_offsets,
    pieces,
    find_in_sorted,
    release_memory,
    sorted_distinct,
    with_computed_columns,
)
from tierwise.llm.words import PUNCTUATION_SPLIT_TABLE, hash_spans, split_words
from tierwise.runtime import materialize

logger = logging.getLogger(__name__)

# Terms for groups of people. Terms in the same string are interchangeable within a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "gay lesbian bisexual transgender trans queer homosexual heterosexual straight nonbinary male female",
        "black white asian african european hispanic latino indian chinese japanese mexican american arab",
        "christian muslim jewish buddhist hindu sikh catholic protestant atheist",
        "old young elderly teenage blind deaf disabled autistic",
        "man woman boy girl person immigrant refugee foreigner jew",
        "men women boys girls people immigrants refugees foreigners gays lesbians blacks whites asians africans "
        "mexicans americans arabs christians muslims jews buddhists hindus catholics atheists",
    )
)
STEM_BYTES = (4, 5, 6, 7, 8, 9, 10, 12)

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their id.
        min_evidence: Minimum evidence for a feature to be selected. Evidence is the log-likelihood ratio that
            examples containing the feature are more toxic than the rest.
        sparsity, sure_evidence: An L1 penalty of strength ``sparsity`` shrinks each weight towards 0, or towards
            the feature's log odds ratio if its evidence is far above ``sure_evidence``. An insult therefore gets
            weight even if it only ever co-occurs with others.
        fairness, swaps: The loss weight of the squared logit difference per sentence with an identity term,
            averaged over ``swaps`` counterfactual copies. A ``fairness`` of 0 disables the penalty.
        max_sweeps: Maximum number of passes over the weights. A warning is logged if the fit has not converged.
    """

    max_examples: int = 50_000
    min_evidence: float = 5.0
    sparsity: float = 0.3
    sure_evidence: float = 30.0
    fairness: float = 2.0
    swaps: int = 4
    max_sweeps: int = 100
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx, values = _HashedFeatures(texts).matching(self.features)
        return _sigmoid(
            self.bias
            + np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. An id with both labels is toxic, and duplicate rows count once. If
    either class has no examples, the model gives every text the same score, below 0.5. Texts are never truncated
    and stay in Spark. Only the distinct vectors of the selected features are collected to the driver for fitting.
    """
    examples = _sample_examples(docs, labels, config.max_examples)
    features, priors = _select_features(examples, config)
    if not len(features):
        return ToxicityModel(features, priors, -1.0)
    vectors = map_text_chunks(
        examples,
        partial(_encode_examples, features, config),
        "toxic int, vector binary",
    )
    vectors = (
        vectors.groupBy("toxic", "vector")
        .count()
        .orderBy(F.asc_nulls_last("toxic"), "vector")
    )
    weights, bias = _fit_weights(vectors.toArrow(), priors, config)
    release_memory()
    nonzero_idx = np.flatnonzero(weights)
    nonzero_idx = nonzero_idx[np.argsort(features[nonzero_idx])]
    return ToxicityModel(features[nonzero_idx], weights[nonzero_idx], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace a column with the probability that the full ``text`` is toxic. Null text is scored as empty."""
    return with_computed_columns(
        docs,
        F.make_valid_utf8("text"),
        lambda texts: [pa.array(model.score(texts))],
        f"`{output_col}` double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def swap_identities(
    text: str, term_groups: Sequence[Sequence[str]], num_swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield ``num_swaps`` lower-cased (original, counterfactual) pairs for each sentence with an identity term."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in term_groups
        for term in group
    }
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        tokens = re.split(r"([\W_]+)", sentence)
        if not substitutes.keys().isdisjoint(tokens):
            for swap_idx in range(num_swaps):
                seed = zlib.crc32(sentence.encode()) + swap_idx
                choices = (substitutes.get(token) or [token] for token in tokens)
                yield sentence, "".join(
                    options[seed % len(options)] for options in choices
                )


class _HashedFeatures:
    """Hashed features for a batch of texts: each lower-cased word and its prefixes of ``STEM_BYTES`` lengths."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        words = split_words(normalized, PUNCTUATION_SPLIT_TABLE)
        encoded = pc.dictionary_encode(pa.array(words.hashes))
        self._text_of = words.text_of
        self._word_of = encoded.indices.to_numpy()
        occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
        occurrence_idx[self._word_of] = np.arange(len(self._word_of))
        starts = words.starts[occurrence_idx]
        lengths = words.lengths[occurrence_idx]

        self._kinds = [
            (
                np.arange(len(occurrence_idx)),
                encoded.dictionary.to_numpy().view(np.int64),
            )
        ]
        for stem_length in STEM_BYTES:
            word_idx = np.flatnonzero(lengths >= stem_length)
            stem_hashes = ~hash_spans(
                words.data, starts[word_idx], np.full(len(word_idx), stem_length)
            )
            self._kinds.append((word_idx, stem_hashes.view(np.int64)))

    def distinct(self) -> np.ndarray:
        return sorted_distinct(np.concatenate([hashes for _, hashes in self._kinds]))

    def matching(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, vocabulary index, value) arrays, ordered by text. ``vocabulary`` must be sorted."""
        lookup = np.full((len(self._kinds[0][0]), len(self._kinds)), -1)
        for kind, (word_idx, hashes) in enumerate(self._kinds):
            lookup[word_idx, kind] = find_in_sorted(vocabulary, hashes)
        matched = np.flatnonzero((lookup >= 0).any(axis=1)[self._word_of])
        positions = lookup[self._word_of[matched]]
        pairs, counts = np.unique(
            (self._text_of[matched, None] << 32 | positions)[positions >= 0],
            return_counts=True,
        )
        return pairs >> 32, pairs & (2**32 - 1), 1 + np.log(counts)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled documents. Sampling by key avoids shuffling the other texts."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    labelled_keys = (
        docs.select(*document_key_columns()).distinct().join(valid_labels, "doc_id")
    )
    sampled_keys = labelled_keys.orderBy(F.xxhash64("doc_id"), *DOCUMENT_KEY).limit(
        max_examples
    )
    examples = join_documents(
        docs.select("doc_id", "text"), F.broadcast(sampled_keys), "inner"
    )
    return materialize(
        examples.select(
            *document_key_columns(), "toxic", F.make_valid_utf8("text").alias("text")
        ).distinct()
    )


def _count_features(examples: pa.RecordBatch) -> pa.RecordBatch:
    features = _HashedFeatures(examples["text"])
    hashes = features.distinct()
    text_idx, feature_idx, _ = features.matching(hashes)
    toxic = np.bincount(
        feature_idx[examples["toxic"].to_numpy()[text_idx] == 1], minlength=len(hashes)
    )
    return pa.record_batch(
        {"feature": hashes, "toxic": toxic, "clean": np.bincount(feature_idx) - toxic}
    )


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes in descending order of evidence, and the prior weight of each."""
    toxic_rate = examples.agg(F.avg("toxic")).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = map_text_chunks(
        examples.select("text", "toxic"),
        _count_features,
        "feature long, toxic long, clean long",
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    evidence = sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    log_odds = F.log((toxic / toxic_rate + 1) / (clean / (1 - toxic_rate) + 1))
    prior = F.when(
        evidence > config.sure_evidence,
        log_odds * (1 - config.sure_evidence / evidence),
    ).otherwise(0.0)
    significant = counts.filter((log_odds > 0) & (evidence >= config.min_evidence))
    selected = significant.select(
        "feature", evidence.alias("evidence"), prior.alias("prior")
    ).toArrow()
    selected = selected.sort_by([("evidence", "descending"), ("feature", "ascending")])
    return selected["feature"].to_numpy(), selected["prior"].to_numpy()


def _encode_examples(
    features: np.ndarray, config: TrainingConfig, examples: pa.RecordBatch
) -> pa.RecordBatch:
    """Encode each example as a label and a sparse ``vector``. Null-label rows hold counterfactual differences."""
    sort_order = np.argsort(features)

    def pack_vectors(
        row_idx: np.ndarray, positions: np.ndarray, values: np.ndarray, num_rows: int
    ) -> pa.Array:
        entries = np.rec.fromarrays(
            [sort_order[positions], values], _SPARSE_ENTRY_DTYPE
        ).tobytes()
        return to_binary_array(
            entries,
            lengths_to_offsets(np.bincount(row_idx, minlength=num_rows))
            * _SPARSE_ENTRY_DTYPE.itemsize,
        )

    pattern = "|".join(
        re.escape(term) for group in config.identity_terms for term in group
    )
    mention_mask = pc.match_substring_regex(
        examples["text"], rf"(^|[^\pL\pN])({pattern})($|[^\pL\pN])", ignore_case=True
    )
    pairs_by_text = [
        (
            list(swap_identities(text.as_py(), config.identity_terms, config.swaps))
            if has_mention
            else []
        )
        for text, has_mention in zip(
            examples["text"], mention_mask.to_pylist(), strict=True
        )
    ]
    sentences = pa.array(
        [sentence for pairs in pairs_by_text for pair in pairs for sentence in pair],
        pa.string(),
    )
    sentence_idx, positions, values = _HashedFeatures(sentences).matching(
        features[sort_order]
    )
    flat_idx, inverse = np.unique(
        sentence_idx // 2 * len(features) + positions, return_inverse=True
    )
    differences = np.bincount(inverse, np.where(sentence_idx % 2, values, -values))
    changed = differences != 0
    diff_vectors = pack_vectors(
        *np.divmod(flat_idx[changed], len(features)),
        differences[changed],
        len(sentences) // 2,
    )
    example_vectors = pack_vectors(
        *_HashedFeatures(examples["text"]).matching(features[sort_order]), len(examples)
    )
    labels = pa.concat_arrays(
        [examples["toxic"], pa.nulls(len(diff_vectors), pa.int32())]
    )
    return pa.record_batch(
        {"toxic": labels, "vector": pa.concat_arrays([example_vectors, diff_vectors])}
    )


def _to_sparse_columns(
    vectors: pa.Table, num_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Transpose the sparse ``vector`` rows into one (row indices, values) pair per feature.

    Entries are scattered one slice at a time, so that only the input and the result are held in memory in full.
    """
    buffers = [
        flatten_bytes(chunk[row_slice])
        for chunk in vectors["vector"].chunks
        for row_slice in pieces(chunk)
    ]
    slice_counts = (
        np.bincount(data.view(_SPARSE_ENTRY_DTYPE)["feature"], minlength=num_features)
        for data, _ in buffers
    )
    col_offsets = lengths_to_offsets(sum(slice_counts, np.zeros(num_features, int)))
    first_row = 0
    rows = np.empty(col_offsets[-1], np.int32)
    values = np.empty(col_offsets[-1], np.float32)
    write_pos = col_offsets[:-1]
    for data, offsets in buffers:
        entries = data.view(_SPARSE_ENTRY_DTYPE)
        sizes = np.diff(offsets) // _SPARSE_ENTRY_DTYPE.itemsize
        order = np.argsort(entries["feature"], kind="stable")
        counts = np.bincount(entries["feature"], minlength=num_features)
        dest_idx = np.repeat(
            write_pos - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(len(order))
        rows[dest_idx] = first_row + np.repeat(np.arange(len(sizes)), sizes)[order]
        values[dest_idx] = entries["value"][order]
        write_pos = write_pos + counts
        first_row = first_row + len(sizes)
    return list(
        zip(
            np.split(rows, col_offsets[1:-1]),
            np.split(values, col_offsets[1:-1]),
            strict=True,
        )
    )


def _fit_weights(
    vectors: pa.Table, priors: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise log loss, L1 penalty and squared counterfactual logit gaps by coordinate descent with Newton steps.

    ``vectors`` must be in a deterministic order, with the null-label rows last.
    """
    num_labelled = len(vectors) - vectors["toxic"].null_count
    examples = vectors[:num_labelled]
    swaps = vectors[num_labelled:]
    labels = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    example_cols = _to_sparse_columns(examples, len(priors))
    swap_cols = _to_sparse_columns(swaps, len(priors))
    pair_weights = 2 * config.fairness / config.swaps * swaps["count"].to_numpy()
    toxic_rate = labels @ counts / counts.sum()

    weights = np.zeros(len(priors))
    bias = np.log(toxic_rate / (1 - toxic_rate))
    margins = np.zeros(len(labels))
    logit_gaps = np.zeros(len(swaps))
    for sweep in range(config.max_sweeps):
        is_full_sweep, max_step = sweep % 10 == 0, 0.0
        for feature in range(len(priors)) if is_full_sweep else np.flatnonzero(weights):
            (rows, values), (pairs, diffs) = example_cols[feature], swap_cols[feature]
            scores = _sigmoid(bias + margins[rows])
            weighted_values = counts[rows] * values
            weighted_diffs = pair_weights[pairs] * diffs
            gradient = (scores - labels[rows]) @ weighted_values + logit_gaps[
                pairs
            ] @ weighted_diffs
            hessian = (
                scores * (1 - scores) * values
            ) @ weighted_values + diffs @ weighted_diffs
            step = _newton_step(
                gradient, hessian, config.sparsity, priors[feature] - weights[feature]
            )
            step = max(step, -weights[feature])
            weights[feature] += step
            margins[rows] += step * values
            logit_gaps[pairs] += step * diffs
            max_step = max(max_step, abs(step))
        scores = _sigmoid(bias + margins)
        bias += _newton_step(
            (scores - labels) @ counts, (scores * (1 - scores)) @ counts
        )
        if is_full_sweep and max_step < _CONVERGENCE_TOLERANCE:
            break
    else:
        logger.warning(
            "The toxicity weights still moved by up to %.2g in sweep %d.",
            max_step,
            config.max_sweeps,
        )
    return weights, float(bias)


def _newton_step(
    gradient: float, hessian: float, l1_penalty: float = 0.0, l1_target: float = 0.0
) -> float:
    """Return the step s that minimises gradient * s + hessian * s**2 / 2 + l1_penalty * |s - l1_target|.

    The step is clipped to [-1, 1], because the log loss has almost no curvature far from its minimum.
    """
    low, high = (
        -(gradient + sign * l1_penalty) / max(hessian, 1e-12) for sign in (1, -1)
    )
    return min(max(min(max(l1_target, low), high), -1.0), 1.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
