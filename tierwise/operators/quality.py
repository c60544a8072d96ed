"""Data quality checks to run on snapshots before training a model."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import accumulate
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tierwise.keys import PANEL_KEY
from tierwise.operators.features import (
    feature_fields,
    feature_names,
    is_floating,
    is_numeric_text,
    numeric_value,
    raw_value,
)
from tierwise.operators.periods import filter_periods
from tierwise.runtime import create_literal_df, union_all

MIN_FRAME_ROWS = 1_000


class MissingSnapshotError(LookupError):
    """Raised when a table has no rows for a required period."""

    @classmethod
    def naming(cls, gaps: Iterable[tuple[str, int]]) -> Self:
        return cls(
            "No rows for " + ", ".join(f"{name} in {month}" for name, month in gaps)
        )


def missing_snapshots(
    tables: Mapping[str, DataFrame],
    months: Sequence[int],
    required: Iterable[str] | None = None,
    pieces: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per required table and month with no data. ``whole_month`` marks months missing all of them.

    By default every table is required. ``pieces`` maps a large table to the parts it is delivered in for
    some months: any part satisfies the check for the full table, and the full table satisfies it for each part.
    """
    accepted_tables = {
        name: {name} for name in (tables if required is None else required)
    }
    for full_table, parts in (pieces or {}).items():
        accepted_tables.get(full_table, set()).update(parts)
        for part in parts:
            accepted_tables.get(part, set()).add(full_table)

    available = union_all(
        filter_periods(table, months)
        .select("yyyymm")
        .distinct()
        .withColumn("name", F.lit(name))
        for name, table in tables.items()
    )
    missing = (
        F.when(~F.arrays_overlap("names", F.lit(sorted(names))), name)
        for name, names in accepted_tables.items()
    )
    return (
        union_all([available, _build_months_df(available, months)])
        .groupBy("yyyymm")
        .agg(F.collect_set("name").alias("names"))
        .withColumn("lacking", F.array_compact(F.array(*missing)))
        .select(
            F.explode("lacking").alias("table_name"),
            "yyyymm",
            (F.size("lacking") == len(accepted_tables)).alias("whole_month"),
        )
    )


def snapshot_gaps(
    tables: Mapping[str, DataFrame], months: Sequence[int]
) -> list[tuple[str, int]]:
    """Collect ``missing_snapshots`` as sorted (table name, month) pairs."""
    return sorted(
        (row.table_name, row.yyyymm)
        for row in missing_snapshots(tables, months).collect()
    )


def require_snapshots(tables: Mapping[str, DataFrame], months: Sequence[int]) -> None:
    """Raise ``MissingSnapshotError`` unless every table has rows for every month."""
    if gaps := snapshot_gaps(tables, months):
        raise MissingSnapshotError.naming(gaps)


def _build_months_df(df: DataFrame, months: Iterable[int]) -> DataFrame:
    return create_literal_df(
        df.sparkSession, ((month,) for month in set(months)), "yyyymm int"
    )


def count_rows_per_key(tables: Sequence[DataFrame]) -> tuple[DataFrame, list[Column]]:
    """Return a DataFrame with one row per key found in any table, and each table's row count column.

    This takes a single shuffle regardless of the number of tables.
    """
    tagged = union_all(
        table.select(*PANEL_KEY, F.lit(index).alias("source"))
        for index, table in enumerate(tables)
    )
    names = [f"copies{index}" for index in range(len(tables))]
    counts = (
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(names)
    )
    return tagged.groupBy(*PANEL_KEY).agg(*counts), [F.col(name) for name in names]


def snapshot_consistency(
    master: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile each table's row counts and keys against the master, per month."""
    key_counts, (master_count, *table_counts) = count_rows_per_key(
        [master, *tables.values()]
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("table_name"),
            "yyyymm",
            F.count_if(master_count > 0).alias("master_customers"),
            F.sum(table_count).alias("table_rows"),
            (F.sum(table_count) - F.count_if(table_count > 0)).alias("repeated_rows"),
            F.count_if((master_count > 0) & (table_count == 0)).alias(
                "missing_customers"
            ),
            F.count_if((master_count == 0) & (table_count > 0)).alias(
                "extra_customers"
            ),
        )
        for name, table_count in zip(tables, table_counts, strict=True)
    ]
    return (
        key_counts.groupBy("yyyymm")
        .agg(F.array(*comparisons).alias("comparisons"))
        .select(F.inline("comparisons"))
        .filter(F.col("master_customers") + F.col("table_rows") > 0)
        .withColumn(
            "consistent",
            F.greatest("repeated_rows", "missing_customers", "extra_customers") == 0,
        )
    )


def column_drift(
    tables: Mapping[str, DataFrame],
    baseline: Mapping[str, int],
    exempt: Collection[str] = (),
) -> dict[str, int]:
    """Return each table's change in column count, omitting tables that are unchanged, exempt or have no baseline."""
    changes = {
        name: len(tables[name].columns) - baseline[name]
        for name in (tables.keys() & baseline) - set(exempt)
    }
    return {name: change for name, change in changes.items() if change}


def validate_months(
    master: DataFrame,
    tables: Mapping[str, DataFrame],
    column_counts: Mapping[str, Mapping[int, int]],
    baseline_month: int,
    exempt: Collection[str] = (),
) -> DataFrame:
    """Validate each month of the master, given each table's column count per month.

    ``keys_ok`` is true if a snapshot contains exactly the master's customers, without duplicates. ``columns_ok``
    is true if its column count matches the baseline month or the table is exempt. A missing snapshot fails both
    checks. ``month_ok`` requires every table to pass both.
    """
    column_checks = create_literal_df(
        master.sparkSession,
        (
            (name, month, count, name in exempt or count == counts.get(baseline_month))
            for name, counts in column_counts.items()
            for month, count in counts.items()
        ),
        "table_name string, yyyymm int, n_columns int, columns_ok boolean",
    )
    return (
        snapshot_consistency(master, tables)
        .filter(F.col("master_customers") > 0)
        .withColumnsRenamed({"table_rows": "n_rows", "consistent": "keys_ok"})
        .join(column_checks, ["table_name", "yyyymm"], "left")
        .fillna({"n_columns": 0, "columns_ok": False})
        .select("yyyymm", "table_name", "n_rows", "n_columns", "keys_ok", "columns_ok")
        .withColumn(
            "month_ok",
            F.bool_and(F.col("keys_ok") & F.col("columns_ok")).over(
                Window.partitionBy("yyyymm")
            ),
        )
    )


def assembly_funnel(
    stages: Mapping[str, DataFrame],
    months: Sequence[int],
    min_rows: int = MIN_FRAME_ROWS,
) -> DataFrame:
    """Count, per month, the first table's customers that remain after each successive inner join.

    The keys of ``stages`` name the count columns. Adds ``covered``, ``kept_all`` and ``large_enough``.
    """
    key_counts, table_counts = count_rows_per_key(
        [filter_periods(table, months) for table in stages.values()]
    )
    match_conditions = accumulate((count > 0 for count in table_counts), and_)
    stage_counts = key_counts.groupBy("yyyymm").agg(
        *(
            F.count_if(is_matched).alias(name)
            for name, is_matched in zip(stages, match_conditions, strict=True)
        )
    )
    names = list(stages)
    first_count = F.col(names[0])
    last_count = F.col(names[-1])
    return (
        _build_months_df(key_counts, months)
        .join(stage_counts, "yyyymm", "left")
        .fillna(0)
        .withColumns(
            {
                "covered": first_count > 0,
                "kept_all": last_count == first_count,
                "large_enough": last_count >= min_rows,
            }
        )
    )


def null_audit(table: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``n_unreadable`` (NaN or non-numeric text) per month and feature.

    Duplicate rows count once. Deduplication runs after each row is encoded as one status character per feature.
    """

    def encode_status(field: StructField) -> Column:
        status = F.when(raw_value(field).isNull(), "n")
        if is_floating(field) or is_numeric_text(field):
            status = status.when(numeric_value(field).isNull(), "u")
        return status.otherwise("-")

    def count_with_status(status: str) -> Column:
        return F.sum(F.when(F.col("state") == status, F.col("count")).otherwise(0))

    return (
        table.select(
            *PANEL_KEY,
            F.concat(*map(encode_status, feature_fields(table))).alias("states"),
        )
        .distinct()
        .groupBy("yyyymm", "states")
        .count()
        .select(
            "yyyymm",
            "count",
            F.posexplode(F.split("states", "")).alias("place", "state"),
        )
        .groupBy("yyyymm", F.get(F.lit(feature_names(table)), "place").alias("feature"))
        .agg(
            F.sum("count").alias("n_rows"),
            count_with_status("n").alias("n_null"),
            count_with_status("u").alias("n_unreadable"),
        )
    )
