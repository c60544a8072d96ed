"""Parquet tables with atomic writes."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.functions.text import quoted
from tierwise.operators.assembly import union_snapshots
from tierwise.operators.key_filter import KeyFilter
from tierwise.operators.periods import filter_periods, list_periods
from tierwise.operators.quality import MissingSnapshotError
from tierwise.operators.repeats import drop_repeats
from tierwise.runtime import (
    broadcast_if_small,
    join_null_safe,
    materialize,
    get_shuffle_partitions,
)
from tierwise.sources.catalog import CatalogTable
from tierwise.sources.files import CommittedBatch, CommitLog, Folder
from tierwise.sources.schemas import SchemaViolationError, build_casts_and_checks

MAX_UNCOMPACTED_BATCHES = 100


class StreamBatchId(NamedTuple):
    """Identifies the stream and micro-batch that produced a write. Committed atomically with the data."""

    stream: str
    batch_id: int


NO_STREAM_BATCH_ID = StreamBatchId("", 0)


class StoredTable:
    """A Parquet table at ``path``.

    If ``schema`` is given (DDL; ``NOT NULL`` and ``VARCHAR(n)`` are enforced), every write is cast
    to it and rejected if any row is invalid. Otherwise, each write keeps its own schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        self._batches = CommitLog(Folder(spark, path))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self._current())

    def row_count(self) -> int:
        """Return the number of stored rows, using commit metadata only."""
        return sum(self._batch_sizes())

    def read_after(self, offset: int) -> DataFrame:
        """Return the rows appended since the table had ``offset`` rows."""
        offsets = [0, *accumulate(self._batch_sizes())]
        new_batches = (
            self._current()[offsets.index(offset) :] if offset in offsets else None
        )
        if new_batches is None or any(
            "supersedes" in batch.notes for batch in new_batches
        ):
            raise LookupError(f"{self.path} was rewritten since it had {offset} rows.")
        return self._scan(new_batches)

    def origins(self) -> dict[str, int]:
        """Return the latest committed batch ID for each stream that has written to the table."""
        return dict(
            sorted(
                origin
                for batch in self._current()
                for origin in _get_stream_batch_ids(batch)
            )
        )

    def holds(self, origin: StreamBatchId) -> bool:
        return self.origins().get(origin.stream, -1) >= origin.batch_id

    def append(
        self,
        rows: DataFrame,
        dry_run: bool = False,
        origin: StreamBatchId = NO_STREAM_BATCH_ID,
    ) -> int:
        """Append all rows, or none if any is invalid, and return the row count. A dry run only validates them."""
        return self._write(rows, dry_run=dry_run, origins=[origin])

    def replace(self, rows: DataFrame, dry_run: bool = False) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(rows, replace=True, dry_run=dry_run)

    def update(self, condition: Column, values: Mapping[str, Column]) -> None:
        """Update the rows that match the condition. As in SQL, a null condition leaves the row unchanged."""
        updates = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        self._rewrite(condition, lambda rows: rows.withColumns(updates))

    def delete(self, condition: Column) -> None:
        """Delete the rows that match the condition. As in SQL, a null condition keeps the row."""
        self._rewrite(condition, lambda rows: rows.filter(~condition.eqNullSafe(True)))

    def compact(self) -> None:
        """Compact small batches, such as those from streaming writes, into one batch of well-sized files."""
        self._write(
            self.read().hint("rebalance", *self._partition_by),
            replace=True,
            origins=[*self.origins().items()],
        )

    def unstored_groups(
        self, rows: DataFrame, keys: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows whose group key is not in the table yet. ``predicate`` limits the stored rows checked."""
        if not self.exists():
            return rows
        stored_df = self.read() if predicate is None else self.read().filter(predicate)
        return join_null_safe(
            rows,
            broadcast_if_small(materialize(stored_df.select(*keys).distinct())),
            keys,
            "left_anti",
        )

    def append_new_groups(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Append only the groups that are not stored yet, so reruns are idempotent."""
        return self.append(self.unstored_groups(rows, keys))

    def _current(self) -> list[CommittedBatch]:
        return self._batches.current()

    def _rewrite(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the table with ``transform``, which must only affect rows that match the condition."""
        if not self.read().filter(condition).isEmpty():
            self.replace(transform(self.read()))

    def _batch_sizes(self) -> list[int]:
        """Return the net change in row count for each batch."""
        return [
            batch.notes["rows"] - batch.notes.get("superseded_rows", 0)
            for batch in self._current()
        ]

    def _paths(self, batch: CommittedBatch) -> list[str]:
        return [batch.folder.path]

    def _has_new_columns(self, rows: DataFrame) -> bool:
        """Return whether the write adds a column, in which case it is committed even if it has no rows."""
        known_columns = {
            name for batch in self._current() for name in _get_batch_schema(batch).names
        }
        return self._schema is None and not known_columns.issuperset(rows.columns)

    def _scan(
        self, batches: Sequence[CommittedBatch], strict: bool = False
    ) -> DataFrame:
        if not batches:
            if self._schema is None:
                raise LookupError(f"Nothing is stored at {self.path}")
            empty_df = self.spark.range(0).drop("id")
            return empty_df.select(
                *build_casts_and_checks(empty_df, StructType.fromDDL(self._schema))[0]
            ).limit(0)
        paths_by_schema = defaultdict(list)
        for batch in batches:
            paths_by_schema[_get_batch_schema(batch)].extend(self._paths(batch))
        dfs = [
            self.spark.read.load(
                paths, "parquet", schema, basePath=self.path
            ).selectExpr(*map(quoted, schema.names))
            for schema, paths in paths_by_schema.items()
            if paths
        ]
        return union_snapshots(dfs, strict)

    def _write(
        self,
        rows: DataFrame,
        replace: bool = False,
        dry_run: bool = False,
        **metadata: Any,
    ) -> int:
        """Count and validate rows while writing them, and commit only if all are valid.

        The ``buckets`` metadata entry, a bucket count followed by column names, also controls the file layout.
        """
        if bucket_spec := metadata.get("buckets"):
            rows = rows.repartition(*bucket_spec)
        columns, checks = (
            build_casts_and_checks(rows, StructType.fromDDL(self._schema))
            if self._schema
            else (["*"], {})
        )
        observation = Observation()
        violation_metrics = (
            F.count_if(check).alias(violation) for violation, check in checks.items()
        )
        output_df = rows.observe(
            observation, F.count("*").alias("rows"), *violation_metrics
        ).select(*columns)

        folder = self._batches.new_folder()
        if dry_run:
            output_df.write.format("noop").mode("append").save()
        elif bucket_spec:
            with CatalogTable.temporary(self.spark) as table:
                writer = (
                    output_df.write.partitionBy(*self._partition_by)
                    .bucketBy(*bucket_spec)
                    .sortBy(*bucket_spec[1:])
                )
                writer.saveAsTable(table.name, "parquet", path=folder.path)
        else:
            output_df.write.partitionBy(*self._partition_by).parquet(folder.path)

        metrics = observation.get
        row_count = metrics.pop("rows")
        if any(metrics.values()):
            details = ", ".join(
                f"{violation} in {count} rows"
                for violation, count in metrics.items()
                if count
            )
            raise SchemaViolationError(f"Nothing was stored at {self.path}: {details}")
        if not dry_run and (
            row_count
            or replace
            or "supersedes" in metadata
            or self._has_new_columns(output_df)
        ):
            partitions = folder.names() if self._partition_by else []
            commit_info = {
                "rows": row_count,
                "schema": output_df.schema.jsonValue(),
                "partitions": partitions,
            }
            self._batches.commit(folder, commit_info | metadata, replace)
        return row_count


class SnapshotStore(StoredTable):
    """A table partitioned by period, whose schema may evolve between periods."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        period_col: str = "yyyymm",
    ):
        super().__init__(spark, path, schema, [period_col])
        self.period = period_col

    def periods(self) -> set[int]:
        """Return the stored periods, using commit metadata only."""
        return {
            period for batch in self._current() for period in _get_batch_periods(batch)
        }

    def columns_by_period(self) -> dict[int, set[str]]:
        """Return the columns each period was written with, using commit metadata only."""
        columns = defaultdict(set)
        for batch in self._current():
            for period in _get_batch_periods(batch):
                columns[period].update(_get_batch_schema(batch).names)
        return dict(columns)

    def versions(self) -> dict[int, str]:
        """Return a hash per period that changes on every write to that period, using commit metadata only."""
        batch_names = defaultdict(str)
        for batch in self._current():
            for period in _get_batch_periods(batch):
                batch_names[period] += batch.folder.path.rpartition("/")[2]
        return {
            period: hashlib.blake2b(names.encode(), digest_size=8).hexdigest()
            for period, names in batch_names.items()
        }

    def replace_periods(self, rows: DataFrame, periods: Collection[int]) -> None:
        """Write the rows and supersede the existing partitions for ``periods`` in a single commit."""
        superseded_rows = (
            self.read_periods(periods).count()
            if self.periods().intersection(periods)
            else 0
        )
        superseded_partitions = [f"{self.period}={period}" for period in periods]
        self._write(
            rows, supersedes=superseded_partitions, superseded_rows=superseded_rows
        )

    def read_periods(
        self, periods: Iterable[int], strict: bool = False, required: bool = False
    ) -> DataFrame:
        """Read the given periods and union them by column name.

        ``strict`` fails unless their column names and order match; ``required`` fails if any period is missing.
        """
        requested = set(periods)
        if required and (missing := requested - self.periods()):
            raise MissingSnapshotError(f"{self.path} lacks {sorted(missing)}")
        batches = self._current()
        matching_batches = [
            batch for batch in batches if requested & _get_batch_periods(batch)
        ]
        return filter_periods(
            self._scan(matching_batches or batches[-1:], strict), requested, self.period
        )

    def fill(
        self, periods: Iterable[int], compute: Callable[[list[int]], DataFrame]
    ) -> None:
        """Backfill any of the given periods that are missing, in a single pass."""
        if missing := sorted(set(periods) - self.periods()):
            self.append(filter_periods(compute(missing), missing, self.period))

    def cached(
        self, periods: Sequence[int], compute: Callable[[list[int]], DataFrame]
    ) -> DataFrame:
        """Use the store as a cache: backfill missing periods, then read them all. Their columns must match."""
        self.fill(periods, compute)
        return self.read_periods(periods, strict=True)

    @contextmanager
    def unstored_rows(
        self, rows: DataFrame, keys: Sequence[str], stream_id: str | None = None
    ) -> Iterator[DataFrame]:
        """Yield one row per key that is not stored yet. The result is only valid inside the ``with`` block.

        Only the key columns of the periods in ``rows`` are read. Data written by ``append_by_key`` is neither
        shuffled nor sorted: incoming keys are repartitioned to match its buckets. Other batches are prefiltered
        at the scan. Batches written by ``stream_id`` are skipped, because a stream deduplicates its own keys.
        """
        new_df = drop_repeats(rows, keys)
        bucket_spec = self._buckets(keys)
        external_batches = [
            batch
            for batch in self._current()
            if {origin.stream for origin in _get_stream_batch_ids(batch)} != {stream_id}
        ]
        periods = set(list_periods(rows, self.period) if external_batches else ())
        bucket_columns = bucket_spec[1:]
        matching_batches = [
            batch for batch in external_batches if periods & _get_batch_periods(batch)
        ]
        # A key's bucket depends on its type, so only batches with the same key types can be read as one table.
        batches_by_key_types = defaultdict(list)
        for batch in (
            batch
            for batch in matching_batches
            if batch.notes.get("buckets") == bucket_spec
        ):
            batches_by_key_types[
                tuple(
                    _get_batch_schema(batch)[name].dataType for name in bucket_columns
                )
            ].append(batch)
        bucketed_batches = max(batches_by_key_types.values(), key=len, default=[])

        if other_batches := [
            batch for batch in matching_batches if batch not in bucketed_batches
        ]:
            stored_df = KeyFilter(rows, keys).thin(
                filter_periods(self._scan(other_batches), periods, self.period)
            )
            new_df = new_df.join(stored_df.hint("merge"), list(keys), "left_anti")
        if not bucketed_batches:
            yield new_df
            return
        with CatalogTable.temporary(self.spark) as table:
            stored_df = self._register_buckets(table, bucketed_batches, periods)
            stored_df = stored_df.select(
                *(F.col(name).alias(f"_stored_{name}") for name in keys)
            )
            # Spark only uses buckets that cover every equi-join key, so the period is compared by subtraction.
            join_conditions = [
                F.col(name) == F.col(f"_stored_{name}") for name in bucket_columns
            ]
            join_conditions += [
                F.col(name) - F.col(f"_stored_{name}") == 0
                for name in keys
                if name == self.period
            ]
            incoming_keys_df = (
                rows.select(*keys)
                .distinct()
                .repartition(*bucket_spec)
                .hint("shuffle_hash")
            )
            existing_keys_df = stored_df.join(
                incoming_keys_df, join_conditions, "left_semi"
            ).hint("shuffle_hash")
            yield new_df.repartition(*bucket_spec).join(
                existing_keys_df, join_conditions, "left_anti"
            )

    def append_by_key(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        origin: StreamBatchId = NO_STREAM_BATCH_ID,
    ) -> int:
        """Append rows bucketed and sorted by key, so ``unstored_rows`` can look them up efficiently."""
        return self._write(rows, buckets=self._buckets(keys), origins=[origin])

    def append_new_rows(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Append one row per key that is not stored yet, so duplicates and replays are ignored."""
        with self.unstored_rows(rows, keys) as new_df:
            return self.append_by_key(new_df, keys)

    def compact(self) -> None:
        """Compact all batches into one. A bucketed store is rebucketed to the session's shuffle partition count."""
        if bucket_specs := [
            batch.notes["buckets"]
            for batch in self._current()
            if "buckets" in batch.notes
        ]:
            bucket_spec = [get_shuffle_partitions(self.spark), *bucket_specs[-1][1:]]
            self._write(
                self.read(),
                replace=True,
                buckets=bucket_spec,
                origins=[*self.origins().items()],
            )
        else:
            super().compact()

    def _buckets(self, keys: Sequence[str]) -> list:
        """Return the bucket count, which is fixed by the first bucketed batch, followed by the non-period keys."""
        bucket_counts = (
            batch.notes["buckets"][0]
            for batch in self._current()
            if "buckets" in batch.notes
        )
        return [
            next(bucket_counts, get_shuffle_partitions(self.spark)),
            *(name for name in keys if name != self.period),
        ]

    def _register_buckets(
        self,
        table: CatalogTable,
        batches: Sequence[CommittedBatch],
        periods: Collection[int],
    ) -> DataFrame:
        """Register the key columns of identically bucketed batches as a catalog table, and read it."""
        num_buckets, *columns = batches[0].notes["buckets"]
        columns_ddl = (
            StructType([_get_batch_schema(batches[0])[name] for name in columns])
            .toNullable()
            .toDDL()
        )
        self.spark.sql(
            f"""
            CREATE TABLE {table.name} ({columns_ddl}, _batch string, {self.period} int) USING parquet
            PARTITIONED BY (_batch, {self.period}) CLUSTERED BY ({", ".join(map(quoted, columns))}) INTO {num_buckets} BUCKETS
            LOCATION :path
            """,
            {"path": self.path},
        )
        partition_specs = (
            f"PARTITION (_batch = '{batch.folder.path.rsplit('=', 1)[1]}', {self.period} = {period})"
            for batch in batches
            for period in _get_batch_periods(batch).intersection(periods)
        )
        self.spark.sql(f"ALTER TABLE {table.name} ADD {' '.join(partition_specs)}")
        return table.read()

    def _rewrite(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the periods that contain matching rows."""
        if periods := list_periods(self.read().filter(condition), self.period):
            self.replace_periods(
                transform(filter_periods(self.read(), periods, self.period)), periods
            )

    def _current(self) -> list[CommittedBatch]:
        """Return the batches, each annotated with the partitions that no later batch has superseded."""
        batches, superseded_partitions = [], set()
        for batch in reversed(super()._current()):
            live_partitions = [
                name
                for name in batch.notes["partitions"]
                if name not in superseded_partitions
            ]
            batches.append(
                CommittedBatch(batch.folder, batch.notes | {"live": live_partitions})
            )
            superseded_partitions.update(batch.notes.get("supersedes", ()))
        return batches[::-1]

    def _paths(self, batch: CommittedBatch) -> list[str]:
        if batch.notes["live"] == batch.notes["partitions"]:
            return [batch.folder.path]
        return [(batch.folder / name).path for name in batch.notes["live"]]


def _get_batch_schema(batch: CommittedBatch) -> StructType:
    return StructType.fromJson(batch.notes["schema"])


def _get_stream_batch_ids(batch: CommittedBatch) -> list[StreamBatchId]:
    return [
        StreamBatchId(*origin)
        for origin in batch.notes.get("origins", [NO_STREAM_BATCH_ID])
    ]


def _get_batch_periods(batch: CommittedBatch) -> set[int]:
    return {int(name.split("=")[1]) for name in batch.notes["live"]}


class MergedTable(StoredTable):
    """A merge-on-read table in which ``combine`` reduces all merged rows to one row per key.

    ``combine`` might keep the latest row per key or sum the rows; it must accept its own output.
    A merge only appends a delta. Deltas are compacted into the base once they exceed it in row count,
    so the cost of a merge scales with the size of the delta rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.combine = combine

    def read(self) -> DataFrame:
        batches = self._current()
        return (
            self.combine(self._scan(batches))
            if len(batches) > 1
            else self._scan(batches)
        )

    def replace(self, rows: DataFrame, dry_run: bool = False) -> int:
        return self._write(
            rows, replace=True, dry_run=dry_run, position=self._position()
        )

    def compact(self) -> None:
        self.replace(self.read().hint("rebalance"))

    def merge(self, rows: DataFrame) -> None:
        """Upsert the rows: insert new keys and update existing ones."""
        self._merge(rows, self._position())

    def catch_up(
        self, source: StoredTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge the rows appended to ``source`` since the last call, exactly once.

        The source offset is committed atomically with the rows. Only compact ``source`` when caught up.
        """
        committed_offset = self._position()
        latest_offset = source.row_count()
        if committed_offset < latest_offset:
            self._merge(transform(source.read_after(committed_offset)), latest_offset)

    def _position(self) -> int:
        return max(
            (batch.notes.get("position", 0) for batch in self._current()), default=0
        )

    def _merge(self, rows: DataFrame, offset: int) -> None:
        self._write(self.combine(rows), position=offset)
        sizes = self._batch_sizes()
        if sizes and (
            sum(sizes[1:]) > sizes[0] or len(sizes) > MAX_UNCOMPACTED_BATCHES
        ):
            self.replace(self.read())
