"""Streaming jobs that ingest feature snapshots and aggregate app sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.keys import PANEL_KEY
from tierwise.operators.features import parse_numeric_text
from tierwise.sources.store import (
    MergedTable,
    StreamBatchId,
    SnapshotStore,
    StoredTable,
)
from tierwise.streaming.arrivals import start_totals_sink, start_deduplicated_sink

INGEST_LOG_SCHEMA = (
    "batch_id bigint not null, yyyymm int not null, n_rows bigint not null"
)
ACTIVITY_TOTALS_SCHEMA = """
    app_uid bigint not null, snap_day int not null, sessions bigint, quote_views bigint, dwell_sec bigint,
    order_cnt bigint, last_started_at timestamp_ntz
"""
SUMMED_MEASURES = ("quote_views", "dwell_sec", "order_cnt")


def ingest_snapshots(
    features_df: DataFrame,
    store: SnapshotStore,
    ingest_log: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream feature rows into the monthly store, parsing numeric text and deduplicating by key.

    ``ingest_log``, an ``INGEST_LOG_SCHEMA`` table, records how many keys were new to the stream per batch and month.
    Keys already written by a batch load or an earlier stream are not stored again.
    """

    def write_new_rows(batch_df: DataFrame, origin: StreamBatchId) -> None:
        if not store.holds(origin):
            with store.unstored_rows(batch_df, PANEL_KEY, origin.stream) as new_df:
                store.append_by_key(new_df, PANEL_KEY, origin)
        if not ingest_log.holds(origin):
            counts_df = batch_df.groupBy("yyyymm").agg(
                F.count("*").alias("n_rows"), F.lit(origin.batch_id).alias("batch_id")
            )
            ingest_log.append(counts_df, origin=origin)

    return start_deduplicated_sink(
        parse_numeric_text(features_df), PANEL_KEY, write_new_rows, checkpoint, interval
    )


def get_activity_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table maintained by ``start_activity_totals_stream``."""

    def aggregate_activity(totals_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("sessions", *SUMMED_MEASURES))
        return totals_df.groupBy("app_uid", "snap_day").agg(
            *sums, F.max("last_started_at").alias("last_started_at")
        )

    return MergedTable(spark, path, ACTIVITY_TOTALS_SCHEMA, aggregate_activity)


def start_activity_totals_stream(
    sessions_df: DataFrame,
    table: MergedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains activity totals per app user and fortnight, counting each session once."""

    def to_increments(batch_df: DataFrame) -> DataFrame:
        return batch_df.fillna(0).withColumns(
            {"sessions": F.lit(1), "last_started_at": F.col("started_at")}
        )

    activity_df = sessions_df.select(
        "session_id", "app_uid", "snap_day", "started_at", *SUMMED_MEASURES
    )
    return start_totals_sink(
        activity_df.filter(F.col("app_uid").isNotNull()),
        ["session_id"],
        to_increments,
        table,
        checkpoint,
        interval,
    )
