"""Managed and external tables in the Spark catalog."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.text import quoted
from tierwise.keys import PANEL_KEY

CREATOR_PROPERTY = "tierwise.application"


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet catalog table: external if created with a location, managed otherwise."""

    spark: SparkSession
    name: str

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Self]:
        """Yield a uniquely named table and drop it on exit. Spark supports bucketing only for catalog tables."""
        table = cls(spark, f"tierwise_{uuid.uuid4().hex}")
        try:
            yield table
        finally:
            table.drop_if_present()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_own(self) -> bool:
        """Return whether this is a managed table created by the current Spark application."""
        creator_app_id = (
            self._details().get("table_properties", {}).get(CREATOR_PROPERTY)
        )
        return creator_app_id == self.spark.sparkContext.applicationId

    def location(self) -> str:
        return self._details()["location"]

    def create_if_absent(self, schema: str, location: str | None = None) -> None:
        table_clause = (
            "LOCATION :value"
            if location
            else f"TBLPROPERTIES ('{CREATOR_PROPERTY}' = :value)"
        )
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet {table_clause}"
        self.spark.sql(
            statement,
            {
                "name": self.name,
                "value": location or self.spark.sparkContext.applicationId,
            },
        )

    def drop_if_present(self) -> None:
        """Drop the table if it exists. External tables keep their files; managed tables are purged, bypassing the trash.

        Purging is irreversible, so a managed table not created by this application raises ``PermissionError``.
        """
        is_managed = self._details().get("type") == "MANAGED"
        if is_managed and not self.is_own():
            raise PermissionError(
                f"{self.name} holds data that this run did not put there, so it is not dropped."
            )
        self.spark.sql(
            f"DROP TABLE IF EXISTS IDENTIFIER(:name) {'PURGE' * is_managed}",
            {"name": self.name},
        )

    def add_column(self, column: str, data_type: str) -> None:
        """Add a column without rewriting data files. The new column is null for existing rows."""
        statement = (
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({quoted(column)} {data_type})"
        )
        self.spark.sql(statement, {"name": self.name})

    def insert(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.select(*map(quoted, self.read().columns)).write.insertInto(self.name)

    def create_bucketed(
        self, snapshots: DataFrame, location: str, num_buckets: int
    ) -> None:
        """Deduplicate snapshots and save them as a table bucketed and sorted by customer and month.

        Tables with the same number of buckets join without a shuffle, which pays off when many
        models build their datasets from the same feature tables.
        """
        deduplicated_df = snapshots.dropDuplicates(list(PANEL_KEY)).repartition(
            num_buckets, *PANEL_KEY
        )
        writer = deduplicated_df.write.bucketBy(num_buckets, *PANEL_KEY).sortBy(
            *PANEL_KEY
        )
        writer.saveAsTable(self.name, format="parquet", path=location)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def count_afresh(self) -> int:
        """Refresh the table and return its row count, including rows other sessions added since the last read."""
        self.spark.catalog.refreshTable(self.name)
        return self.read().count()

    def _details(self) -> dict[str, Any]:
        if not self.exists():
            return {}
        metadata_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name}
        )
        return json.loads(metadata_df.first()[0])
