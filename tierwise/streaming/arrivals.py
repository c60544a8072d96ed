"""File stream sources, streaming deduplication and ``foreachBatch`` sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.runtime import materialize, session_defaults
from tierwise.sources.files import Folder
from tierwise.sources.store import MergedTable, StreamBatchId, StoredTable

# State retention for the salted deduplication stage. No rows are lost unless the clock moves back by more than this.
SALTED_STATE_TTL = "1 day"

# Keep state on executor disks instead of the heap, and checkpoint only the keys that each micro-batch adds.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup for each new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark shuffles all rows for a key to one task before deduplicating. To avoid skew from hot keys, a first stage
    deduplicates by key salted with the input partition ID. Only the second stage keeps its state indefinitely.
    """
    salted_df = stream_df.withColumns(
        {"_salt": F.spark_partition_id(), "_arrived": F.current_timestamp()}
    )
    prededuped_df = salted_df.withWatermark(
        "_arrived", SALTED_STATE_TTL
    ).dropDuplicatesWithinWatermark([*keys, "_salt"])
    return prededuped_df.drop("_salt", "_arrived").dropDuplicates(list(keys))


def start_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` sink that triggers at ``interval`` (e.g. ``5 minutes``), or ``availableNow`` if unset.

    The last micro-batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def start_deduplicated_sink(
    stream_df: DataFrame,
    keys: Sequence[str],
    write_new_rows: Callable[[DataFrame, StreamBatchId], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate the stream and start a sink on it. A replayed batch has the same rows and ``StreamBatchId``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID distinguishes this stream from an earlier one at the same checkpoint path. Evaluating the
        # batch updates the state store, so materialize it once and in full, whatever the writer does with it.
        stream_id = Folder(stream_df.sparkSession, checkpoint).read_json("metadata")[
            "id"
        ]
        write_new_rows(materialize(batch_df), StreamBatchId(stream_id, batch_id))

    with session_defaults(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return start_sink(
            deduplicate_stream(stream_df, keys), write_batch, checkpoint, interval
        )


def start_totals_sink(
    stream_df: DataFrame,
    keys: Sequence[str],
    to_increments: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate the stream and aggregate it into a table of running totals.

    Only one checkpoint may feed the table, because checkpoints do not share deduplication state.
    """
    changelog = StoredTable(table.spark, f"{table.path}/changes")

    def write_new_rows(batch_df: DataFrame, origin: StreamBatchId) -> None:
        if changelog.origins().keys() - {origin.stream} or (
            table.exists() and not changelog.exists()
        ):
            raise ValueError(
                f"{table.path} was fed from another checkpoint, so rows could be counted twice."
            )
        if not changelog.holds(origin):
            changelog.append(table.combine(to_increments(batch_df)), origin=origin)
        table.catch_up(changelog, lambda df: df)

    return start_deduplicated_sink(
        stream_df, keys, write_new_rows, checkpoint, interval
    )
