"""Tests for the SQL, CSV, JSON, catalog and JDBC sources."""

import uuid

import pytest

from tests.support import assert_rows_equal
from tierwise.operators.periods import list_periods
from tierwise.sources.catalog import CatalogTable
from tierwise.sources.formats import parse_documents, read_csv_lookup, run_sql
from tierwise.sources.tables import Tables

PEOPLE = [(1, "Alice"), (2, "Bob")]


def test_run_sql_binds_parameters_to_prevent_injection(spark, table):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    tables = {"people": table("id int, name string", [*PEOPLE, (3, payload)])}
    sql = "WITH named AS (SELECT * FROM people WHERE name = :name) SELECT ID, '{}' AS Braces FROM named -- note"
    result_df = run_sql(spark, sql, tables, {"name": payload})
    assert (result_df.columns, [tuple(row) for row in result_df.collect()]) == (
        ["id", "braces"],
        [(3, "{}")],
    )
    assert not spark.catalog.tableExists("people")


@pytest.mark.parametrize("as_function", [False, True])
def test_population_source_accepts_dataframe_sql_or_callable(
    sample_tables, as_function
):
    population_df = sample_tables["population"].filter("yyyymm = 202603")
    for source in (population_df, "SELECT * FROM population WHERE yyyymm = 202603"):
        tables = sample_tables.with_table(
            "population",
            (lambda _, bound_source=source: bound_source) if as_function else source,
        )
        assert list_periods(tables["population"]) == [202603]
        assert tables["customer_master"] is sample_tables["customer_master"]


def test_glossary_is_optional(spark, tmp_path):
    assert Tables.in_folder(spark, str(tmp_path)).glossary.isEmpty()
    assert Tables.in_catalog(spark, "default").glossary.isEmpty()


@pytest.mark.parametrize("content", ["rate,ym\n1.5,202401\n", "ym,rate\nJanuary,1.5\n"])
def test_read_csv_lookup_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rates.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_lookup(
            spark, str(tmp_path / "rates.csv"), "ym int, rate double"
        ).collect()


def test_parse_documents_requires_json_object_and_nulls_only_invalid_fields(table):
    # All documents here, including the malformed ones, are synthetic.
    valid_docs = {
        ' {"memo": " a\\"\\u00e9 ", "extra": [1], "amount": -7}\n': (-7, ' a"é '),
        '{"amount": 9223372036854775807}': (2**63 - 1, None),
        '{"amount": 9223372036854775808, "memo": "big"}': (None, "big"),
        '{"amount": "12", "memo": "text"}': (None, "text"),
        '{"amount": 1.0, "memo": "fraction"}': (None, "fraction"),
        '{"amount": {"memo": "inner"}, "memo": "nested"}': (None, "nested"),
        '{"amount": "", "memo": ""}': (None, ""),
        '{"Amount": 1, "memo": null}': (None, None),
        "{}": (None, None),
    }
    invalid_docs = [
        '{"amount": 1',
        '{"amount": 1} x',
        '{"amount": 1}]',
        '{"amount": 1},{}',
        '{"amount": 1},0]',
    ]
    invalid_docs += [
        "{'amount': 1}",
        '[{"amount": 1}]',
        '{"amount": NaN}',
        '{"amount": 01}',
        "null",
        "timeout",
        "",
    ]
    df = table(
        "text string, doc string",
        [(text, text) for text in (*valid_docs, *invalid_docs)],
    )
    expected = [(text, True, *fields) for text, fields in valid_docs.items()]
    expected += [(text, False, None, None) for text in invalid_docs]
    assert_rows_equal(
        parse_documents(df, "doc", "amount bigint, memo string"), expected
    )


def test_catalog_table_lifecycle(spark, table, tmp_path):
    people_table = CatalogTable(spark, "catalog_people")
    people_table.drop_if_present()
    people_table.create_if_absent("id bigint, name string", str(tmp_path / "it's here"))
    people_table.insert(table("id bigint, name string", PEOPLE))
    people_table.add_column("age", "int")
    people_table.insert(table("age int, name string, id bigint", [(40, "Eve", 3)]))
    expected = [(1, "Alice", None), (2, "Bob", None), (3, "Eve", 40)]
    assert_rows_equal(Tables.in_catalog(spark, "default")["catalog_people"], expected)
    people_table.drop_if_present()
    assert not people_table.exists()
