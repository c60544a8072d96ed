"""Joins and unions of snapshot tables.

Each table is deduplicated on the join key before it is joined, so duplicates cause neither row fan-out
nor skew. Deduplication and all joins use the same key, so each table is shuffled at most once.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.keys import PANEL_KEY
from tierwise.operators.repeats import drop_repeats, first_per_key
from tierwise.runtime import broadcast_if_small, union_all

# Suffixes for the first and second occurrences of a duplicate column name. Later ones use their table name.
DUPLICATE_NAME_SUFFIXES = {1: "_y", 2: "_x"}


def rename_duplicate_features(
    tables: Mapping[str, DataFrame], keys: Sequence[str] = PANEL_KEY
) -> dict[str, DataFrame]:
    """Rename the features that occur in more than one table."""
    occurrences = Counter(
        name for table in tables.values() for name in table.columns if name not in keys
    )
    seen: Counter[str] = Counter()
    renamed = {}
    for table_name, table in tables.items():
        duplicates = [name for name in table.columns if occurrences[name] > 1]
        seen.update(duplicates)
        new_names = {
            name: name + DUPLICATE_NAME_SUFFIXES.get(seen[name], f"_{table_name}")
            for name in duplicates
        }
        renamed[table_name] = table.withColumnsRenamed(new_names)
    return renamed


def filter_by_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Keep the rows whose key exists in ``reference_df``, such as the customer master."""
    return df.join(reference_df.select(*keys).distinct(), list(keys), "left_semi")


def join_features(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    keys: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Join the features of every table. ``inner`` drops rows that are unmatched in any table; ``left`` keeps them."""
    for table in rename_duplicate_features(tables, keys).values():
        df = df.join(drop_repeats(table, keys), list(keys), how)
    return df


def join_table_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Full outer join the parts of a table split by column. Keys missing from a part get nulls in its columns."""
    return reduce(
        lambda left, right: left.join(right, list(PANEL_KEY), "full"),
        map(drop_repeats, parts),
    )


def attach_indicators(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left join the monthly market indicators, keyed by ``ym``. Missing values stay null."""
    return df.join(
        broadcast_if_small(indicators), F.col("yyyymm") == F.col("ym"), "left"
    ).drop("ym")


def union_snapshots(snapshots: Sequence[DataFrame], strict: bool = False) -> DataFrame:
    """Union snapshots by column name. With ``strict``, raise unless column names and order match."""
    column_layouts = {tuple(snapshot.columns) for snapshot in snapshots}
    if strict and len(column_layouts) > 1:
        raise ValueError(f"The snapshots' columns differ: {sorted(column_layouts)}")
    return union_all(snapshots)


def merge_customer_books(
    master: DataFrame, priority_col: str, preferred_book: str
) -> DataFrame:
    """Keep the highest-priority row per customer and month, breaking ties in favor of ``preferred_book``.

    Rows with a null priority are dropped.
    """
    order = [F.desc(priority_col), F.col("book") != preferred_book, F.col("book")]
    return first_per_key(
        master.filter(F.col(priority_col).isNotNull()), PANEL_KEY, order
    )
