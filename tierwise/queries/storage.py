"""Queries that load, export, update and transfer tables."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import month_end, month_range
from tierwise.functions.scores import is_valid_score
from tierwise.keys import MODEL_KEY, MODEL_MONTH_KEY
from tierwise.plans.feature_store import load_snapshots
from tierwise.plans.workspace import Workspace
from tierwise.products import ESTABLISHED
from tierwise.queries.settings import (
    BACKTEST_MONTH,
    FIRST_MONTH,
    LOADING_MONTH,
    RUN,
    SCORING_MONTH,
)
from tierwise.runtime import (
    is_local,
    create_literal_df,
    materialize,
    union_per_table,
    make_scratch_path,
)
from tierwise.sources import schemas
from tierwise.sources.catalog import CatalogTable
from tierwise.sources.documents import (
    FIELD_REPORT_SCHEMA,
    infer_json_schema,
    count_distinct_values,
    flatten_documents,
)
from tierwise.sources.formats import (
    ORDER_DOCUMENT_SCHEMA,
    export_parquet,
    parse_documents,
    run_sql,
)
from tierwise.sources.jdbc import Database, infer_sink_schema
from tierwise.sources.store import SnapshotStore, StoredTable
from tierwise.sources.tables import Tables, read_table

logger = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.tierwise.jdbc.url"
UNKNOWN_OUTCOME = 999

WEALTH_EXTRACT_SQL = """
    SELECT CUSTOMER_ID, YYYYMM, coalesce(wealth_flag, 0) AS FLAG, coalesce(wealth_y, 0) AS Y
    FROM population
    WHERE segment = :segment AND yyyymm BETWEEN :first_month AND :last_month
"""
EXPORTED_SCORES_SCHEMA = """
    party_id varchar(20) not null, product string not null, segment string not null, snap_date date not null,
    probability double
"""


def feature_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature store load twice and return the status, row count and load count per table and month."""
    tables = Tables.in_folder(spark, folder)
    workspace = Workspace.scratch(spark)
    sources = tables.named("customer_master", *tables.feature_tables)
    for _ in range(2):
        load_snapshots(workspace, sources, month_range(FIRST_MONTH, LOADING_MONTH), RUN)

    keys = ["table_name", "yyyymm"]
    snapshots = {name: workspace.snapshots(name).read() for name in sources}
    row_counts = union_per_table(
        snapshots,
        lambda table: table.groupBy("yyyymm").agg(F.count("*").alias("stored_rows")),
    )
    loads = (
        workspace.load_log.read()
        .groupBy(*keys)
        .agg(F.max("status").alias("status"), F.count("*").alias("loads"))
    )
    return (
        loads.join(row_counts, keys, "left")
        .fillna(0)
        .select(*keys, "status", "stored_rows", "loads")
    )


def sql_extract_export(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a year of the established wealth population with parameterized SQL and export it as Parquet."""
    parameters = {
        "segment": ESTABLISHED,
        "first_month": 202412,
        "last_month": BACKTEST_MONTH,
    }
    extract = run_sql(
        spark,
        WEALTH_EXTRACT_SQL,
        Tables.in_folder(spark, folder).named("population"),
        parameters,
    )
    return export_parquet(extract, make_scratch_path(spark, "extract"))


def order_documents_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the app's JSON order documents into typed columns."""
    documents = (
        read_table(spark, folder, "app_activity")
        .select("session_id", "order_doc")
        .dropna()
        .distinct()
    )
    return parse_documents(documents, "order_doc", ORDER_DOCUMENT_SCHEMA)


def order_schema_discover(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of the order documents, write them as a typed table and return per-field statistics."""
    workspace = Workspace.scratch(spark)
    sessions = read_table(spark, folder, "app_activity")
    raw_documents = materialize(
        sessions.select("session_id", "order_doc").dropna().distinct()
    )
    schema = infer_json_schema(raw_documents, "order_doc")
    orders = workspace.table("orders")
    orders.replace(flatten_documents(raw_documents, "order_doc", schema.fields))

    logger.info(
        "Stored %d order documents; %d texts are no JSON object.",
        schema.n_documents,
        schema.n_malformed,
    )
    totals = create_literal_df(
        spark,
        [(schema.n_documents, schema.n_malformed)],
        "n_documents bigint, n_malformed bigint",
    )
    workspace.table("document_log").append(RUN.stamp(totals))
    report = create_literal_df(spark, schema.fields, FIELD_REPORT_SCHEMA).drop(
        "column_name"
    )
    return report.join(
        count_distinct_values(orders.read(), schema.fields), "field", "left"
    ).fillna({"n_distinct": 0})


def sink_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Infer database column types and string widths for the feature tables and the app sessions."""
    tables = Tables.in_folder(spark, folder)
    return union_per_table(
        tables.named(*tables.feature_tables, "app_activity"), infer_sink_schema
    )


def declared_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scores to a table with an explicit schema: create, overwrite, dry-run an append, then append."""
    scores = read_table(spark, folder, "model_scores")
    export_columns = (
        F.col("customer_id").alias("party_id"),
        *MODEL_KEY,
        month_end(F.col("yyyymm")).alias("snap_date"),
        F.nanvl("score", F.lit(None)).alias("probability"),
    )
    current_scores = scores.filter(F.col("yyyymm") == SCORING_MONTH).select(
        *export_columns
    )
    table = StoredTable(
        spark, make_scratch_path(spark, "scores"), EXPORTED_SCORES_SCHEMA
    )
    table.replace(current_scores)
    table.replace(
        scores.filter(F.col("yyyymm") != SCORING_MONTH).select(*export_columns)
    )
    table.append(current_scores, dry_run=True)
    table.append(current_scores)
    return table.read()


def bulk_insert_all_or_none(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt three atomic inserts of app sessions with ``app_uid`` NOT NULL. One violation rejects the whole batch."""
    sessions = read_table(spark, folder, "app_activity")
    schema = schemas.APP_ACTIVITY_SCHEMA.replace(
        "app_uid bigint", "app_uid bigint not null"
    )
    table = StoredTable(spark, make_scratch_path(spark, "sessions"), schema)
    is_recent = F.col("snap_day") >= 20260125
    has_user_id = F.col("app_uid").isNotNull()

    attempts = []
    for attempt, batch_filter in enumerate(
        (~is_recent & has_user_id, is_recent, is_recent & has_user_id), 1
    ):
        try:
            inserted_count = table.append(sessions.filter(batch_filter))
            result = (inserted_count, True, inserted_count)
        except schemas.SchemaViolationError:
            result = (sessions.filter(batch_filter).count(), False, 0)
        attempts.append((attempt, *result, table.read().count()))
    report_schema = "attempt int, offered_rows bigint, accepted boolean, inserted_rows bigint, table_rows bigint"
    return create_literal_df(spark, attempts, report_schema)


def table_add_column(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the customer master's main book into a catalog table, add a column, then insert the other books."""
    customer_master = read_table(spark, folder, "customer_master")
    table = CatalogTable(spark, "tierwise_customer_books")
    schema = "customer_id bigint, yyyymm int, book string"
    location = make_scratch_path(spark, "customer_books")
    table.drop_if_present()
    table.create_if_absent(schema, location)
    table.insert(customer_master.filter(F.col("book") == "main"))
    table.create_if_absent(schema, location)
    table.add_column("months_from_last_txn", "int")
    table.insert(customer_master.filter(F.col("book") != "main"))
    return table.read()


def scores_update_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Store a copy of the scores, null out invalid scores and unknown labels, and delete low-scoring negatives."""
    table = SnapshotStore(
        spark, make_scratch_path(spark, "scores"), schemas.MODEL_SCORES_SCHEMA
    )
    table.replace(read_table(spark, folder, "model_scores"))
    table.update(~is_valid_score(F.col("score")), {"score": F.lit(None)})
    table.update(F.col("y") == UNKNOWN_OUTCOME, {"y": F.lit(None)})
    table.delete((F.col("score") < 0.01) & (F.col("y") == 0))
    return table.read().select("customer_id", *MODEL_MONTH_KEY, "score", "y")


def database_table_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scores and the population to a database over JDBC, then read them back with a parameterized query.

    Column types are inferred for the scores and explicit for the population. The result counts rows,
    valid scores and customers with a known segment per model and month. ``spark.tierwise.jdbc.url``
    selects the database; if it is unset, a local session falls back to embedded Derby.
    """
    tables = Tables.in_folder(spark, folder)
    database = Database(spark, _get_jdbc_url(spark))
    scores = tables["model_scores"].withColumn("score", F.nanvl("score", F.lit(None)))
    population = (
        tables["population"].select("customer_id", "yyyymm", "segment").distinct()
    )
    column_types = {
        "customer_id": "NUMERIC(19) NOT NULL",
        "yyyymm": "INTEGER NOT NULL",
        "segment": "VARCHAR(4000)",
    }

    with _temporary_table(database, "scores") as score_table, _temporary_table(
        database, "population"
    ) as population_table:
        database.insert(scores, score_table)
        database.create_if_absent(population_table, column_types)
        database.insert(population, population_table)
        sql = f"""
            SELECT s.product, s.segment, s.yyyymm, count(*) AS n_rows,
                   count_if(s.score BETWEEN :lowest AND :highest) AS valid_scores, count(p.segment) AS with_segment
            FROM {score_table} s LEFT JOIN {population_table} p USING (customer_id, yyyymm)
            GROUP BY ALL
        """
        partition_columns = dict.fromkeys(
            (score_table, population_table), "customer_id"
        )
        return materialize(
            database.query(sql, {"lowest": 0.0, "highest": 1.0}, partition_columns)
        )


def _get_jdbc_url(spark: SparkSession) -> str:
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach."
        )
    return "jdbc:derby:memory:tierwise;create=true"


@contextmanager
def _temporary_table(database: Database, prefix: str) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit."""
    name = f"{prefix}_{uuid.uuid4().hex[:16]}"
    try:
        yield name
    finally:
        database.drop_if_present(name)
