"""Tests for JSON schema inference and flattening."""

import pytest

from tests.support import assert_rows_equal, get_physical_plan
from tierwise.sources.documents import (
    infer_json_schema,
    count_distinct_values,
    flatten_documents,
)


def documents(table, *json_strings):
    return table("id int, doc string", enumerate(json_strings))


def test_infers_most_frequent_type_and_counts_type_conflicts(table):
    # The last five documents are intentionally malformed.
    docs_df = documents(
        table,
        '{"n": 1, "tie": 1, "flag": true, "wide": 1, "void": null, "nested": [1, {"a": 2}], "point": 1.0}',
        ' {"wide": 9223372036854775808, "flag": false, "tie": "1", "\\u006e": -9223372036854775808, "point": 1} ',
        '{"n": "3", "flag": 0, "tie": null, "nested": "x\\n", "point": -0e0}',
        '{"point": 0}',
        None,
        *('{"n": 1', '{"n": 1} {"n": 2}', "[1]", "", "{'n': 1}"),
    )
    schema = infer_json_schema(docs_df, "doc")
    assert (schema.n_documents, schema.n_malformed) == (4, 5)
    assert {field.field: field[2:] for field in schema.fields} == {
        "flag": ("BOOLEAN", 2, 1, 0, 1),
        "n": ("BIGINT", 2, 1, 0, 1),
        "nested": ("STRING", 2, 0, 0, 2),
        "point": ("DOUBLE", 4, 0, 0, 0),
        "tie": ("STRING", 1, 1, 1, 1),
        "void": ("STRING", 0, 0, 1, 3),
        "wide": ("DOUBLE", 2, 0, 0, 2),
    }
    flattened_df = flatten_documents(docs_df, "doc", schema.fields)
    expected = [
        (0, True, 1, '[1,{"a":2}]', 1.0, None, None, 1.0),
        (1, False, -(2**63), None, 1.0, "1", None, 2.0**63),
        (2, None, None, "x\n", 0.0, None, None, None),
        (3, None, None, None, 0.0, None, None, None),
    ]
    assert_rows_equal(flattened_df, expected)
    expected_counts = [
        ("flag", 2),
        ("n", 2),
        ("nested", 2),
        ("point", 2),
        ("tie", 1),
        ("wide", 2),
    ]
    assert_rows_equal(
        count_distinct_values(flattened_df, schema.fields), expected_counts
    )
    assert "Python" not in get_physical_plan(flattened_df)


def test_each_field_gets_a_unique_column_name(table, workspace):
    docs_df = documents(
        table, '{"a": 1, "A": 2, "a_2": 3, "id": 4, "doc": 5, "": 6, "b.`c d": 7}'
    )
    output_table = workspace.table("typed")
    output_table.replace(
        flatten_documents(docs_df, "doc", infer_json_schema(docs_df, "doc").fields)
    )
    expected = {
        "id": 0,
        "_1": 6,
        "A": 2,
        "a_2": 1,
        "a_2_2": 3,
        "b.`c d": 7,
        "doc": 5,
        "id_2": 4,
    }
    assert output_table.read().first().asDict() == expected


def test_schema_inference_handles_empty_input_and_enforces_max_fields(table):
    assert infer_json_schema(documents(table), "doc").n_documents == 0
    empty_object_df = documents(table, "{}")
    assert (
        infer_json_schema(empty_object_df, "doc").fields == []
        and flatten_documents(empty_object_df, "doc", []).count() == 1
    )
    docs_df = documents(table, *(f'{{"key{i}": 1}}' for i in range(4)))
    assert len(infer_json_schema(docs_df, "doc", max_fields=4).fields) == 4
    with pytest.raises(ValueError, match="more than 3"):
        infer_json_schema(docs_df, "doc", max_fields=3)
