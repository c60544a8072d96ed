"""Queryable staging tables that hold incoming data until it is loaded into the monthly snapshot store."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans.feature_store import load_snapshots
from tierwise.plans.gate import MASTER, stored_digests
from tierwise.plans.workspace import Run, Workspace
from tierwise.runtime import map_concurrently
from tierwise.sources.catalog import CatalogTable

logger = logging.getLogger(__name__)


class DrainResult(NamedTuple):
    """The number of rows staged, the number added to the store, and whether the staging table was dropped."""

    staged_rows: int
    moved_rows: int
    purged: bool


@dataclass(frozen=True)
class StagingArea:
    """A catalog database with one managed staging table per source, each with a fixed name."""

    spark: SparkSession
    database: str

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.database}.staged_{name}")

    def deliver(self, name: str, df: DataFrame) -> None:
        """Append rows without deduplicating, creating the staging table if it does not exist."""
        self.table(name).create_if_absent(df.schema.toNullable().toDDL())
        self.table(name).insert(df)

    def drain(
        self,
        workspace: Workspace,
        names: Sequence[str],
        run: Run,
        retained_tables: Collection[str] = (MASTER,),
    ) -> dict[str, DrainResult]:
        """Load and log every staged month missing from the store, then drop each staging table and its files.

        A table is not dropped if it is in ``retained_tables``, is empty, has rows whose month is not stored,
        or received new rows during the load. A table created by an earlier run is also retained and must be
        dropped by its owner. Missing tables are skipped without error.
        """

        def drain_table(name: str) -> DrainResult:
            table = self.table(name)
            store = workspace.snapshots(name)
            counts_by_month = (
                dict(table.read().groupBy("yyyymm").count().collect())
                if table.exists()
                else {}
            )
            staged_count = sum(counts_by_month.values())
            initial_store_count = store.row_count()
            if months := sorted(counts_by_month.keys() - {None}):
                load_snapshots(workspace, {name: table.read()}, months, run)
                stored_digests(workspace, [name], months)
            is_purge_candidate = (
                bool(months)
                and name not in retained_tables
                and store.periods() >= counts_by_month.keys()
            )
            if (
                purged := is_purge_candidate
                and table.is_own()
                and table.count_afresh() == staged_count
            ):
                table.drop_if_present()
            elif is_purge_candidate:
                logger.warning(
                    "%s stays: it gained rows, or this run did not create it.",
                    table.name,
                )
            return DrainResult(
                staged_count, store.row_count() - initial_store_count, purged
            )

        return dict(
            zip(names, map_concurrently(self.spark, drain_table, names), strict=True)
        )
