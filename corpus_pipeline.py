"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels``
and ``benchmark``, and processes the full output of the previous stage. All stages but the last return documents.

Null or empty text is scored as having no words, is never matched as a duplicate, contains no benchmark items or
secrets, and produces no tokens. Rows with a null id are excluded from training and have the lowest priority within
a duplicate group. All null sources are treated as a single owner. Duplicate rows that contain words are
deduplicated in the second stage. Texts are never truncated. Other columns pass through the first four stages
unchanged, regardless of their names, and empty input produces empty output. In addition to ``doc_id`` and ``text``,
the fourth stage requires ``source`` and ``n_chars``, and the fifth requires ``lang`` and ``source``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.bpe import encode_and_decode
from tierwise.llm.decontamination import drop_contaminated
from tierwise.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tierwise.llm.queries import load_default_tokenizer, fit_default_toxicity_model
from tierwise.llm.secret_scan import MASK, redact_secrets
from tierwise.llm.toxicity import drop_toxic
from tierwise.sources.files import ScratchSpace
from tierwise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_default_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of exact and near duplicates. Documents without words are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask likely live credentials, skipping widely copied examples, and recompute ``n_chars`` for masked texts."""
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and whether they decode back to its text. Null text is treated as empty."""
    return encode_and_decode(docs, load_default_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared scratch space for the next to read.

    Only the final output is retained, so no data with unmasked secrets is left behind, even if the run fails.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark, "corpus")
    try:
        for _, stage in STAGES:
            docs = scratch.replace(stage(spark, docs, sf_dir), compression="zstd")
    except BaseException:
        scratch.free()
        raise
    return docs
