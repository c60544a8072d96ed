"""Shared helpers for document DataFrames, which have ``doc_id``, ``text`` and any additional columns.

Ids may be null or duplicated, so documents use a composite key of the id and a hash of the text. This ensures
that a result joins back to exactly the rows it was computed from.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_key")


def document_key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold (1 of ``num_folds``). Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(True),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` to ``docs`` on ``DOCUMENT_KEY`` and drop the key columns that came from ``results``."""
    doc_id_col, text_key_col = (
        unique_column_name(docs, f"_{name}") for name in DOCUMENT_KEY
    )
    results = results.withColumnsRenamed(
        {"doc_id": doc_id_col, "text_key": text_key_col}
    )
    join_condition = F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(text_key_col)
    )
    return docs.join(results, join_condition, how).drop(doc_id_col, text_key_col)
