"""Tests for stored tables and their atomic write guarantees."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, assert_rows_equal, get_physical_plan, stop
from tierwise.operators.repeats import first_per_key
from tierwise.runtime import map_concurrently
from tierwise.sources.files import CommitLog
from tierwise.sources.schemas import SchemaViolationError
from tierwise.sources.store import MergedTable, SnapshotStore, StoredTable

PEOPLE_SCHEMA = "id int not null, name varchar(5)"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def people(spark, table, path):
    stored_table = StoredTable(spark, path, PEOPLE_SCHEMA)
    assert (
        stored_table.append(table("name string, id bigint", [("Alice", 1), (None, 2)]))
        == 2
    )
    return stored_table


def test_reading_unwritten_table_requires_declared_schema(spark, path):
    assert StoredTable(spark, path, PEOPLE_SCHEMA).read().dtypes == [
        ("id", "int"),
        ("name", "string"),
    ]
    with pytest.raises(LookupError):
        StoredTable(spark, path).read()


@pytest.mark.parametrize("dry_run", [False, True])
@pytest.mark.parametrize(
    ("schema", "rows", "problem"),
    [
        ("id int", [(3,), (None,)], "id is null in 1 rows"),
        ("name string", [("Bob",)], "id is null"),
        ("id string", [("3",), ("three",)], "id is no int"),
        ("id bigint", [(2**40,)], "id is no int"),
        ("id double", [(3.5,)], "id is not whole"),
        ("id int, name string", [(3, "Robert")], "name is too long"),
        ("id int, email string", [(3, None)], "Undeclared"),
    ],
)
def test_schema_violation_rejects_entire_write(
    people, table, schema, rows, problem, dry_run
):
    with pytest.raises(SchemaViolationError, match=problem):
        people.replace(table(schema, rows), dry_run)
    assert_rows_equal(people.read(), [(1, "Alice"), (2, None)])


def test_task_failure_exposes_no_partial_write(spark, people):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        people.append(failing_df)
    assert people.read().count() == 2


def test_crash_before_commit_preserves_existing_rows(spark, people, path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "commit", stop)
        people.delete(F.col("id") == 1)
    assert StoredTable(spark, path, PEOPLE_SCHEMA).read().count() == 2


def test_update_and_delete_skip_null_predicates_and_keep_snapshot_isolation(people):
    original_df = people.read()
    people.update(
        F.col("name") != "Bob", {"id": F.col("id") + 10, "name": F.lit("Bob")}
    )
    assert_rows_equal(people.read(), [(11, "Bob"), (2, None)])
    people.delete(F.col("name") == "Bob")
    assert_rows_equal(people.read(), [(2, None)])
    people.delete(F.lit(True))
    assert people.read().isEmpty()
    assert_rows_equal(original_df, [(1, "Alice"), (2, None)])


def test_concurrent_appends_are_all_committed(spark, people, table):
    map_concurrently(
        spark, lambda row_id: people.append(table("id int", [(row_id,)])), range(10, 18)
    )
    assert people.read().count() == 10


def test_append_new_groups_skips_existing_groups(people, table):
    df = table("id int, name string", [(3, "Alice"), (4, None), (5, "Bob"), (6, "Bob")])
    assert [people.append_new_groups(df, ["name"]) for _ in range(2)] == [2, 0]


def test_string_partition_values_round_trip(spark, table, path):
    rows = [("007", 1), ("a/b=c d", 2), ("Fund", 3), ("fund", 4)]
    stored_table = StoredTable(spark, path, partition_by=["product"])
    stored_table.append(table("product string, id int", rows))
    assert_rows_equal(stored_table.read(), rows)


def test_snapshots_with_schema_drift_union_by_name_unless_strict(spark, table, path):
    store = SnapshotStore(spark, path)
    store.append(table("yyyymm int, a tinyint, b string", [(1, 1, "x")]))
    store.append(table("yyyymm int, a bigint, b string", [(2, 2**40, "y")]))
    store.append(table("b string, a bigint, yyyymm int", [("z", 3, 3)]))
    store.append(table("yyyymm int, c double", [(4, 0.5)]))
    assert_rows_equal(
        store.read_periods([1, 4]), [(1, 1, "x", None), (4, None, None, 0.5)]
    )
    assert_rows_equal(
        store.read_periods([1, 2], strict=True), [(1, 1, "x"), (2, 2**40, "y")]
    )
    for drifted_periods in ([2, 3], [2, 4]):
        with pytest.raises(ValueError, match="columns differ"):
            store.read_periods(drifted_periods, strict=True)


def test_empty_append_evolves_schema(spark, table, path):
    store = SnapshotStore(spark, path)
    for col_name in "aab":
        store.append(table(f"yyyymm int, {col_name} int", []))
    assert store.read().columns == ["yyyymm", "a", "b"]


def test_cache_computes_only_missing_periods(spark, table, path):
    store = SnapshotStore(spark, path)
    requested_months = []

    def compute(months):
        requested_months.append(months)
        return table(
            "yyyymm int, request int",
            [(month, len(requested_months)) for month in (1, 2, 4)],
        )

    store.fill([1, 3], compute)
    assert_rows_equal(store.cached([1, 2, 3], compute), [(1, 1), (2, 2)])
    store.fill([1, 2], compute)
    assert requested_months == [[1, 3], [2, 3]]


@pytest.mark.parametrize("stored_rows", [3, 1_000])
def test_append_new_rows_deduplicates_and_is_idempotent(
    spark, table, path, stored_rows
):
    store = SnapshotStore(spark, path)
    store.append(spark.range(stored_rows).selectExpr("id", "1 AS yyyymm"))
    batch_df = table("id bigint, yyyymm int", [(1, 1), (-1, 1), (-1, 1), (1, 2)])
    assert [store.append_new_rows(batch_df, ["id", "yyyymm"]) for _ in range(2)] == [
        2,
        0,
    ]


def test_key_lookup_does_not_shuffle_or_sort_stored_keys(spark, path):
    store = SnapshotStore(spark, path)
    key_cols = ["id", "yyyymm"]

    def make_batch(start, id_type="bigint"):
        return spark.range(start, start + 200).selectExpr(
            f"{id_type}(id div 2) AS id", "int(id % 2) AS yyyymm"
        )

    assert [
        store.append_new_rows(make_batch(start), key_cols) for start in (0, 101)
    ] == [200, 101]
    with store.unstored_rows(make_batch(150), key_cols) as new_df:
        assert new_df.count() == 49
        plan_parts = get_physical_plan(new_df).rpartition("LeftSemi")
        assert (
            re.search(r"\n +\+- ShuffledHashJoin [^\n]*$", plan_parts[0])
            and "Bucketed: true" in plan_parts[2]
        )
        assert not re.search("Exchange|Sort", plan_parts[2].partition("FileScan")[0])
    assert store.append_new_rows(make_batch(150, "int"), key_cols) == 49
    assert store.append_new_rows(make_batch(151), key_cols) == 1
    store.compact()
    assert store.append_new_rows(make_batch(152), key_cols) == 1
    assert store.read().distinct().count() == store.row_count() == 352
    assert not [
        table.name
        for table in spark.catalog.listTables()
        if re.fullmatch("tierwise_[0-9a-f]+", table.name)
    ]


def test_update_and_delete_rewrite_only_matching_partitions(spark, table, path):
    store = SnapshotStore(spark, path)
    store.append(table("id int, yyyymm int", [(1, 1), (2, 1), (3, 2), (4, 3)]))
    untouched_files = [file for file in store.read().inputFiles() if "yyyymm=3" in file]
    store.update(F.col("id") == 1, {"id": F.lit(10)})
    store.delete(F.col("id") == 3)
    store.delete(F.col("id") == 99)
    assert_rows_equal(store.read(), [(10, 1), (2, 1), (4, 3)])
    assert (store.periods(), store.row_count()) == ({1, 3}, 3) and set(
        untouched_files
    ) < set(store.read().inputFiles())
    store.delete(F.lit(True))
    assert store.read().isEmpty()


def test_merge_keeps_highest_version_regardless_of_arrival_order(spark, table, path):
    schema = "id int, version int"
    merged_table = MergedTable(
        spark, path, schema, lambda df: first_per_key(df, ["id"], [F.desc("version")])
    )
    for rows in (
        [],
        [(1, 5), (2, 1), (2, 2)],
        [(1, 4)],
        [(3, 1), (2, 3)],
        [(3, 1), (2, 3)],
        [(1, 1)],
    ):
        merged_table.merge(table(schema, rows))
    assert_rows_equal(merged_table.read(), [(1, 5), (2, 3), (3, 1)])


def test_incremental_merge_applies_each_append_exactly_once(spark, table, path):
    schema = "id int, amount bigint"
    source = StoredTable(spark, f"{path}/source", schema)
    totals = MergedTable(
        spark,
        path,
        schema,
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )
    for i in range(5):
        source.append(table(schema, [(0, 1), (i, 10)]))
        for _ in range(i % 3):
            totals.catch_up(source, lambda df: df)
    assert_rows_equal(totals.read(), [(0, 15), (1, 10), (2, 10), (3, 10), (4, 10)])

    for _ in range(2):
        source.compact()
    totals.compact()
    source.append(table(schema, [(0, 100)]))
    totals.catch_up(source, lambda df: df)
    assert_rows_equal(totals.read().filter("id = 0"), [(0, 115)])

    source.append(table(schema, [(0, 1)]))
    source.compact()
    with pytest.raises(LookupError, match="rewritten"):
        totals.catch_up(source, lambda df: df)


def test_compaction_preserves_rows_and_periods(spark, table, path):
    store = SnapshotStore(spark, path)
    rows = [(i, i % 2) for i in range(6)]
    for row in rows:
        store.append(table("id int, yyyymm int", [row]))
    store.compact()
    assert_rows_equal(store.read(), rows)
    assert (store.periods(), len(store.read().inputFiles())) == ({0, 1}, 2)
