"""Access to the input tables by name."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.assembly import join_table_parts
from tierwise.operators.periods import filter_periods, list_periods
from tierwise.runtime import create_literal_df, union_all
from tierwise.sources.formats import run_sql

FEATURE_TABLES = ("feat_profile", "feat_assets", "feat_trading")

TableSource = DataFrame | str | Callable[["Tables"], DataFrame | str]

# Maps each table that may be split by columns to the names of its part tables.
ColumnsByTable = Mapping[str, Sequence[str]]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Tables:
    """Registry of input tables: ``population``, ``customer_master`` and the feature, log and lookup tables."""

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[str], DataFrame],
        feature_tables: Sequence[str] = FEATURE_TABLES,
    ):
        self.spark = spark
        self.feature_tables = tuple(feature_tables)
        self._read = cache(reader)

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        feature_tables: Sequence[str] = FEATURE_TABLES,
    ) -> Self:
        """Create a registry backed by a directory of Parquet tables."""
        return cls(spark, lambda name: read_table(spark, folder, name), feature_tables)

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        database: str,
        feature_tables: Sequence[str] = FEATURE_TABLES,
    ) -> Self:
        """Create a registry backed by a catalog database."""
        return cls(
            spark, lambda name: spark.table(f"{database}.{name}"), feature_tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        try:
            return self[name]
        except LookupError:
            return None
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return None

    def with_pieces(
        self,
        parts: ColumnsByTable,
        list_months: Callable[[str], Collection[int]] | None = None,
    ) -> Self:
        """Return a registry that fills a table's missing months by joining its parts, where all parts are present.

        ``list_months`` optionally supplies a table's months without scanning it.
        """

        def get_months(name: str) -> set[int]:
            df = self.optional(name)
            return set(
                ()
                if df is None
                else list_months(name) if list_months else list_periods(df)
            )

        def read(name: str) -> DataFrame:
            if name not in parts or not (
                months := set.intersection(*map(get_months, parts[name]))
                - get_months(name)
            ):
                return self[name]
            joined_df = join_table_parts(
                [filter_periods(self[part], months) for part in parts[name]]
            )
            return union_all(
                df for df in (self.optional(name), joined_df) if df is not None
            )

        return type(self)(self.spark, read, self.feature_tables)

    def with_table(self, name: str, source: TableSource) -> Self:
        """Return a registry with one table added or replaced, such as a custom population.

        ``source`` is a DataFrame, a SQL query over the snapshot tables, or a function that takes this
        registry and returns either.
        """
        resolved = source(self) if callable(source) else source
        df = (
            run_sql(self.spark, resolved, self.snapshots)
            if isinstance(resolved, str)
            else resolved
        )
        return type(self)(
            self.spark,
            lambda requested: df if requested == name else self[requested],
            self.feature_tables,
        )

    def named(self, *names: str) -> dict[str, DataFrame]:
        """Return the given tables, keyed by name."""
        return {name: self[name] for name in names}

    @property
    def features(self) -> dict[str, DataFrame]:
        """The feature tables, in join order."""
        return self.named(*self.feature_tables)

    @property
    def glossary(self) -> DataFrame:
        """The feature glossary. It only annotates reports, so a missing table is treated as empty."""
        if (glossary_df := self.optional("feature_glossary")) is not None:
            return glossary_df
        return create_literal_df(
            self.spark, [], "feature string, meaning string, glossary string"
        )

    @property
    def snapshots(self) -> dict[str, DataFrame]:
        """All tables used to build a model frame."""
        return self.named("customer_master", "population", *self.feature_tables)
