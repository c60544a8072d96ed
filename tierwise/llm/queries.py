"""Queries that apply each operator to a full table in a data folder, called as ``query(spark, folder)``.

Large output values are summarized by size and digest, so that two runs can be compared row by row.
"""

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.bpe import ByteLevelBpe, encode_and_decode
from tierwise.llm.collocations import mine_collocations, top_collocations
from tierwise.llm.decontamination import find_contamination
from tierwise.llm.documents import DOCUMENT_KEY, document_key_columns, is_held_out
from tierwise.llm.filter_audit import audit_document_filters
from tierwise.llm.html_text import extract_text
from tierwise.llm.jaccard import JaccardJoin, SimilarityConfig
from tierwise.llm.language_model import score_with_backoff_model
from tierwise.llm.phrases import PhraseCountConfig
from tierwise.llm.search import quantize, top_k_inner_products
from tierwise.llm.secret_scan import RULES, find_secrets
from tierwise.llm.sharding import assign_shards
from tierwise.llm.token_files import read_token_files, write_token_files
from tierwise.llm.token_ids import tokenize
from tierwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tierwise.llm.warc import PAGE_ID_PATTERN, read_archives, write_archives
from tierwise.runtime import join_null_safe, materialize, make_scratch_path
from tierwise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def load_default_tokenizer(tokenizer_folder: str | None = None) -> ByteLevelBpe:
    """Load the 50,000-token tokenizer from the given folder, defaulting to ``TOKENIZER_DIR``."""
    return ByteLevelBpe.from_file(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_default_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity classifier on the folder's ``labels`` table, holding out one of five folds."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), load_default_tokenizer()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _array_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding, ranked by fixed-point inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    extracted = extract_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "title",
        "text",
        F.length("text").cast("long").alias("n_chars"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(
        docs, fit_default_toxicity_model(docs, folder), "score"
    ).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by source, language and size.

    ``grown_shard`` is null because the space-filling curve's ranges are recomputed when a shard is added.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", size, checksum, row_no
    )
    tiebreakers = ["text_crc32", "doc_id", "size", "row_no"]
    assignments = assign_shards(
        materialize(doc_metadata),
        ["source", "lang", "size"],
        shards=16,
        ties=tiebreakers,
        law="rows",
    )
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.85 on 4-word shingles."""
    with JaccardJoin(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    ) as join:
        return materialize(
            join.groups().select(
                "doc_id", "n_shingles", "component_id", "component_size"
            )
        )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to Zstandard WARC archives, then read them back and summarize each record."""
    archive_path = make_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, folder, "pages"),
        archive_path,
        captured_at=dt.datetime.now(dt.UTC),
    )

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, PAGE_ID_PATTERN, 1).try_cast("long")

    return read_archives(spark, archive_path).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's findings as ``kind:start:end``, with counts of likely live secrets and common examples."""
    docs = read_table(spark, folder, "documents")
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    finding = F.struct("start", "rule", "kind", "is_base", "is_live", "verdict", label)
    findings_by_doc = (
        find_secrets(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter(F.coalesce("findings", F.array()), lambda x: x[field] == value)

    return join_null_safe(
        docs.select(*document_key_columns()), findings_by_doc, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", rule.kind))
            .cast("long")
            .alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.base
        ),
        _array_digest(filter_findings("is_base", True).label).alias("base_sha256"),
        F.concat_ws(",", "findings.label").alias("spans"),
        F.size(filter_findings("is_live", True)).cast("long").alias("n_live"),
        F.size(filter_findings("verdict", "example")).cast("long").alias("n_examples"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under backoff and unigram models trained on 90% of the corpus."""
    scored = score_with_backoff_model(
        read_table(spark, folder, "documents"), is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scored.withColumnRenamed("unigram_score", "base_score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what five quality filters remove at each step of all 120 filter orderings."""
    return audit_document_filters(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations among phrases of up to five words that occur at least 100 times."""
    docs = read_table(spark, folder, "documents")
    language = F.coalesce("lang", F.lit("und"))
    ranked = top_collocations(
        mine_collocations(
            docs, language, PhraseCountConfig(min_count=100, max_words=5)
        ),
        2_000,
    )
    return ranked.select(
        F.col("group").alias("lang"),
        F.col("rank").cast("long"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Huffman-coded files, then read them back and summarize each document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    output_path = make_scratch_path(spark, "tokens")
    write_token_files(
        tokenize(
            read_table(spark, folder, "documents"),
            tokenizer_file,
            EOS_TOKEN_ID,
            by_words=True,
        ),
        output_path,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _array_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)
