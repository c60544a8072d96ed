"""Tests for the corpus queries and the corpus pipeline, run against the sample tables."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from html.parser import HTMLParser
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import random_words
from tests.llm.test_bpe import expected_ids
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_secret_scan import reference_base_findings
from tests.llm.test_token_files import library_ids
from tests.llm.test_warc import record_id
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    connect_duckdb,
)
from tierwise.llm import queries, queries_sql
from tierwise.llm.language_model import Smoothing
from tierwise.runtime import get_shared_dir

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def digest(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(
        connect_duckdb(sample_folder)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )


@pytest.fixture(scope="module")
def pages(sample_folder):
    return dict(
        connect_duckdb(sample_folder)
        .sql("SELECT page_id, coalesce(html, '') FROM pages ORDER BY 1")
        .fetchall()
    )


QUERIES_WITH_SQL = (
    queries.nearest_embeddings,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.filter_interactions,
    queries.phrase_collocations,
)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder),
        getattr(queries_sql, query.__name__.upper()),
        sample_folder,
    )


def test_bpe_round_trip(spark, sample_folder, texts):
    expected = [
        (doc_id, len(ids := expected_ids(text)), digest(ids), digest([text]))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_folder), expected)


class ReferenceWordParser(HTMLParser):
    """Extract the text after a page's head element using the standard library HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.text = ""
        self.feed(html.partition("</head>")[2])
        self.close()

    def handle_starttag(self, tag, _):
        self.handle_endtag(tag)
        self.text += "* " * (tag == "li")

    def handle_endtag(self, tag):
        self.text += "" if tag in ("a", "b", "i", "span") else " "

    def handle_data(self, data):
        self.text += "" if self.cdata_elem else data


def test_page_texts_keep_heading_and_strip_markup_and_scripts(
    spark, sample_folder, pages
):
    rows = queries.page_texts(spark, sample_folder).collect()
    assert sorted(row.page_id for row in rows) == list(pages)
    assert all("  * " in row.text and "©" in row.text for row in rows)
    assert not any(re.search(r"track\(|margin:|</li>", row.text) for row in rows)
    assert all(row.title in row.text.split("\n") for row in rows)
    assert all(
        row.text.split() == ReferenceWordParser(pages[row.page_id]).text.split()
        for row in rows
    )


def test_detects_toxicity_in_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    labels = dict(
        connect_duckdb(folder).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (get_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    true_positives = confusion[1, 1]
    false_negatives = confusion[1, 0]
    false_positives = confusion[0, 1]
    assert true_positives > 10 * (false_negatives + false_positives)


def test_document_shards(spark, sample_folder, texts):
    rows = queries.document_shards(spark, sample_folder).collect()
    actual = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert actual == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    row_counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in range(16) for slot in range(row_counts[shard])
    }
    assert (
        len(row_counts) == 16
        and max(row_counts.values()) - min(row_counts.values()) <= 1
    )


def test_archived_pages(spark, sample_folder, pages):
    max_id_by_html = {html: page_id for page_id, html in pages.items()}
    record_info = {
        n: (
            ("response", None)
            if max_id_by_html[html] == n
            else ("revisit", max_id_by_html[html])
        )
        for n, html in pages.items()
    }
    expected = [
        (n, len(html.encode()), record_id(n, html)[-33:-1], *record_info[n])
        for n, html in pages.items()
    ]
    assert_rows_equal(queries.archived_pages(spark, sample_folder), expected)


def test_secret_report(spark, sample_folder, texts):
    expected = []
    for doc_id, text in texts.items():
        findings = sorted(reference_base_findings(text), key=lambda finding: finding[1])
        labels = [":".join(map(str, finding)) for finding in findings]
        counts = Counter(kind for kind, *_ in findings)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest(labels),
                ",".join(labels),
            )
        )
    assert_rows_equal(
        queries.secret_report(spark, sample_folder).drop("n_live", "n_examples"),
        expected,
    )


def test_context_lowers_held_out_perplexity(spark, sample_folder, texts):
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if get_fold(doc_id, 10)], Smoothing()
    )
    expected = [
        (doc_id, get_fold(doc_id, 10) == 0, *reference.figures(text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.language_model_scores(spark, sample_folder).drop(
            "n_backoffs", "perplexity"
        ),
        expected,
    )
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in expected
            if held_out
        )
        > 0
    )


def test_token_files_match_reference_tokenizer_in_doc_order(
    spark, sample_folder, texts
):
    expected, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*library_ids(text), 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_rows_equal(queries.token_file_round_trip(spark, sample_folder), expected)


def write_corpus(table, folder, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    table(DOCUMENTS_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    table("doc_id bigint, toxic int", labels).write.parquet(f"{folder}/labels.parquet")
    table("item_id bigint, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    # The insult and the password are synthetic test data.
    labelled_rows = [
        (doc_id, " ".join(random_words(doc_id, 40)) + " nitwit" * (doc_id % 4 == 0))
        for doc_id in range(120)
    ]
    base_text = " ".join(random_words(500, 200))
    benchmark_text = " ".join(random_words(501, 12))
    long_text = " ".join(random_words(502, 150_000))
    dropped_rows = [
        (200, f"{base_text} nitwit"),
        (202, base_text),
        (203, f"{base_text} again"),
        (204, f"so {benchmark_text}"),
        (201, base_text),
    ]
    retained_rows = [
        (201, base_text),
        (205, None),
        (206, ""),
        (None, "no id"),
        (208, long_text),
        (207, "my password=Zq81Lm0x leaked"),
    ]
    write_corpus(
        table,
        tmp_path,
        labelled_rows + dropped_rows + retained_rows,
        [(n, int(n % 4 == 0)) for n in range(120)],
        [(1, benchmark_text)],
    )
    retained_rows = [
        *(row for row in labelled_rows if row[0] % 4),
        *retained_rows[:-1],
        (207, "my password=<SECRET> leaked"),
    ]
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "token_ids", "round_trips"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, expected_ids(text), True) for doc_id, text in retained_rows],
    )
    assert len(list(Path(get_shared_dir(spark)).glob("corpus-*"))) == 1


def test_stages_preserve_schema_of_empty_input(spark, table, tmp_path):
    write_corpus(table, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.collect() == [] for df in filtered_dfs)
        and encoded_df.collect() == []
    )


def test_stages_preserve_columns_that_collide_with_internal_names(
    spark, table, tmp_path
):
    # The password is synthetic test data.
    base_text = " ".join(random_words(1, 60))
    texts = [
        (None, base_text),
        (1, base_text),
        (1, base_text),
        (2, None),
        (3, "a test item"),
        (4, "password=Zq81Lm0x"),
    ]
    write_corpus(table, tmp_path, texts, [(1, 0), (3, 1)], [(1, "test item")])
    extra_columns = "toxic toxicity row size text_key _text_key _doc_id is_first spans owner token_ids decoded a.b".split()
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr(
        "*", *(f"'x' AS `{name}`" for name in extra_columns)
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_dtypes
    retained_rows = [(1, base_text), (2, None), (4, "password=<SECRET>")]
    assert_rows_equal(
        docs_df,
        [
            (doc_id, text, None, "web", len(text or ""), *"x" * len(extra_columns))
            for doc_id, text in retained_rows
        ],
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).select(
        "doc_id", "token_ids", "round_trips"
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, expected_ids(text), True) for doc_id, text in retained_rows],
    )
