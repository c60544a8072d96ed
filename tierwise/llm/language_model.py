"""Score a corpus with an n-gram model trained on it, using a weighted backoff automaton (Allauzen et al., ACL 2003).

Each training n-gram is an arc from its context's state, weighted by its smoothed log-probability. Each state has
a failure arc to its context's suffix, weighted by the probability mass that smoothing reserves for unseen
tokens. A text is scored in a single stateful left-to-right pass.

The model is unpruned, so it grows with the corpus and is never loaded onto a single machine. Counts are aggregated
in shards, and each block of documents receives only the states and arcs that its texts can reach.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.blocks import BLOCK_BYTES, TextBlocks
from tierwise.llm.tasks import lengths_to_offsets, find_in_sorted
from tierwise.llm.words import WHITESPACE_SPLIT_TABLE, GOLDEN_GAMMA, mix64, split_words

LANE_TOKENS = 128
ROOT_STATE = 0

_ROOT_HASH, _START_HASH, _END_HASH = mix64(np.arange(1, 4, dtype=np.uint64))
_TOKEN_FLAG = np.uint64(1)

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double, n_backoffs long"
)


@dataclass(frozen=True)
class Smoothing:
    """Parameters of a hierarchical Dirichlet model (MacKay and Peto, 1995) over n-grams of up to ``order`` tokens.

    The unigram probability is (c + ``added``) / (N + ``added`` * (V + 1)), with one vocabulary slot for all unknown
    words. Given a context seen c(h) times, the probability is (c(hw) + a * P(w | shorter context)) / (c(h) + a), where
    the prior weight a = ``strength`` * c(h) ** ``growth`` grows like the number of distinct continuations.
    Probabilities sum to 1 in every state. Each additional order shuffles about twice the compressed corpus size.
    """

    order: int = 2
    added: float = 0.1
    strength: float = 10.0
    growth: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or self.added <= 0 or self.strength <= 0:
            raise ValueError(
                "The order, the added count and the strength must be above 0."
            )


def score_with_backoff_model(
    docs: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false, then score all documents.

    ASCII letters are lowercased. Texts are split on ASCII whitespace and an end token is appended, so a null or
    empty text has only that token. Duplicate rows each count toward training. Returns one row per input row, with
    ``doc_id``, ``held_out`` (null is treated as true), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probabilities ``unigram_score`` and ``score``, ``n_backoffs`` (failure arcs
    taken) and ``perplexity``. With no training data, every token is unknown and scores 0. A very long text is
    processed untruncated in its own block. Empty input produces empty output, and other columns are not read.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    blocks = TextBlocks.pack(input_df, block_bytes)

    def count_ngrams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _NgramIndex(block, smoothing.order)
        return ngrams.keys[ngrams.by_key], ngrams.counts[ngrams.by_key]

    def count_vocabulary(keys: np.ndarray) -> int:
        return np.count_nonzero(keys & _TOKEN_FLAG)

    scored_df = blocks.with_corpus_counts(
        count_ngrams, partial(_score_block, smoothing), _SCORES_SCHEMA, count_vocabulary
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _NgramIndex:
    """A block's distinct n-grams, indexed in order of length, starting with the empty n-gram at ``ROOT_STATE``.

    ``stream`` holds the concatenated tokens, with each text wrapped in start and end tokens. N-gram ``i`` is
    ``context[i]`` followed by ``token[i]``, and dropping its first token gives ``suffix[i]``. ``counts`` covers
    only the block's training texts, and ``keys`` identifies n-grams across blocks.
    """

    def __init__(self, block: pa.RecordBatch, order: int):
        words = split_words(block["text"], WHITESPACE_SPLIT_TABLE)
        offsets = lengths_to_offsets(words.counts + 2)
        self.starts = offsets[:-1]
        token_hashes = np.full(offsets[-1], _END_HASH)
        token_hashes[self.starts] = _START_HASH
        token_hashes[np.arange(len(words.hashes)) + 2 * words.text_of + 1] = (
            words.hashes
        )
        token_hashes, self.stream = np.unique(token_hashes, return_inverse=True)
        self.alphabet = len(token_hashes)
        is_training = np.repeat(
            ~block["held_out"].to_numpy(zero_copy_only=False), words.counts + 2
        )
        position_in_text = np.arange(offsets[-1]) - np.repeat(
            self.starts, words.counts + 2
        )

        self.levels: list[slice] = []
        self.context = self.suffix = self.token = np.array([ROOT_STATE])
        self.counts = np.array([np.count_nonzero(is_training & (position_in_text > 0))])
        hashes = np.array([_ROOT_HASH])
        ngram_ending_at = np.full(len(self.stream), ROOT_STATE)
        for length in range(1, order + 1):
            ends = np.flatnonzero(position_in_text >= length - 1)
            arcs, arc_indices = np.unique(
                ngram_ending_at[ends - 1] * self.alphabet + self.stream[ends],
                return_inverse=True,
            )
            (context, token), suffix = np.divmod(arcs, self.alphabet), np.empty_like(
                arcs
            )
            suffix[arc_indices] = ngram_ending_at[ends]
            ngram_ending_at[ends] = len(hashes) + arc_indices
            self.levels.append(slice(len(hashes), len(hashes) + len(arcs)))
            hashes = np.append(
                hashes, mix64(hashes[context] * GOLDEN_GAMMA + token_hashes[token])
            )
            self.counts = np.append(
                self.counts,
                np.bincount(arc_indices[is_training[ends]], minlength=len(arcs)),
            )
            self.context, self.token = np.append(self.context, context), np.append(
                self.token, token
            )
            self.suffix = np.append(self.suffix, suffix)

        self.keys = hashes & ~_TOKEN_FLAG
        self.keys[self.levels[0]] |= (token_hashes != _START_HASH) * _TOKEN_FLAG
        self.by_key = np.argsort(self.keys)


class _BackoffAutomaton:
    """The subset of the model reachable from one block. A state's id is the index of its context n-gram."""

    def __init__(
        self,
        ngrams: _NgramIndex,
        counts: np.ndarray,
        vocabulary: int,
        smoothing: Smoothing,
    ):
        smoothed_total = counts[ROOT_STATE] + smoothing.added * (vocabulary + 1)
        prior = smoothing.strength * np.maximum(counts, 1) ** smoothing.growth
        probability = (counts + smoothing.added) / smoothed_total
        for level in ngrams.levels[1:]:
            context = ngrams.context[level]
            pseudo_counts = prior[context] * probability[ngrams.suffix[level]]
            probability[level] = (counts[level] + pseudo_counts) / (
                counts[context] + prior[context]
            )

        seen_ids = np.flatnonzero(counts[1:]) + 1
        self.alphabet = ngrams.alphabet
        self.memory = smoothing.order - 1
        self.arc_labels = (
            ngrams.context[seen_ids] * ngrams.alphabet + ngrams.token[seen_ids]
        )
        self.arc_weights = np.log10(probability[seen_ids])
        self.arc_targets = np.where(
            seen_ids < ngrams.levels[-1].start, seen_ids, ngrams.suffix[seen_ids]
        )
        self.failure_targets = ngrams.suffix
        self.failure_weights = np.log10(prior / (counts + prior))
        self.failure_weights[ROOT_STATE] = np.log10(smoothing.added / smoothed_total)
        self.token_weights = np.log10(probability[ngrams.levels[0]])

    def traverse(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's path weight and the number of failure arcs taken to consume it.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``memory`` tokens,
        so starting each lane that many tokens early yields the same state as a sequential scan.
        """
        positions = (
            np.arange(0, len(stream), LANE_TOKENS)
            + np.arange(-self.memory, LANE_TOKENS)[:, None]
        )
        states = np.full(positions.shape[1], ROOT_STATE)
        steps = [
            self._advance(states, tokens)
            for tokens in stream.take(positions, mode="clip")
        ][self.memory :]
        weights, backoffs = (
            np.stack(column, axis=1).ravel()[: len(stream)]
            for column in zip(*steps, strict=True)
        )
        return weights, backoffs

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane's state by one token, in place. The root's failure arc consumes an unknown word."""
        weights = np.zeros(len(states))
        backoffs = np.zeros(len(states), np.int64)
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            arcs = find_in_sorted(
                self.arc_labels,
                states[active_lanes] * self.alphabet + tokens[active_lanes],
            )
            matched_lanes = active_lanes[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            failed_lanes = active_lanes[arcs < 0]
            weights[matched_lanes] += self.arc_weights[matched_arcs]
            states[matched_lanes] = self.arc_targets[matched_arcs]
            active_lanes = failed_lanes[states[failed_lanes] != ROOT_STATE]
            backoffs[active_lanes] += 1
            weights[failed_lanes] += self.failure_weights[states[failed_lanes]]
            states[failed_lanes] = self.failure_targets[states[failed_lanes]]
        return weights, backoffs


def _score_block(
    smoothing: Smoothing, block: pa.RecordBatch, totals: np.ndarray, vocabulary: int
) -> pa.Table:
    ngrams = _NgramIndex(block, smoothing.order)
    counts = np.empty_like(totals)
    counts[ngrams.by_key] = totals
    automaton = _BackoffAutomaton(ngrams, counts, vocabulary, smoothing)
    weights, backoffs = automaton.traverse(ngrams.stream)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, excluding the start token, which only initializes the state."""
        values[ngrams.starts] = 0
        return np.add.reduceat(values, ngrams.starts)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": sum_per_text(np.ones(len(ngrams.stream), np.int64)),
            "n_known": sum_per_text(
                np.minimum(counts[ngrams.levels[0]], 1)[ngrams.stream]
            ),
            "train_tokens": np.full(len(block), counts[ROOT_STATE]),
            "unigram_score": sum_per_text(automaton.token_weights[ngrams.stream]),
            "score": sum_per_text(weights),
            "n_backoffs": sum_per_text(backoffs),
        }
    )
