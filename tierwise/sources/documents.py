"""Schema inference and flattening for JSON documents.

Every document is parsed as a VARIANT, and a single aggregation counts the value types of each field. There is no
sampling, so even a field that occurs once is detected. Unlike with Spark's built-in schema inference, a single
string value does not widen a numeric column to STRING.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierwise.functions.text import quoted
from tierwise.sources.formats import is_json_object

MAX_FIELDS = 10_000

# JSON value types accepted by each SQL column type.
_JSON_TYPES_BY_SQL_TYPE = {
    "STRING": ["text"],
    "BIGINT": ["integer"],
    "DOUBLE": ["integer", "fraction"],
    "BOOLEAN": ["boolean"],
}
_COUNTED_JSON_TYPES = (
    "text",
    "integer",
    "fraction",
    "boolean",
    "null",
    "object",
    "malformed",
)


class InferredField(NamedTuple):
    """A top-level field with its output column and counts of matching, type-mismatched, null and missing values."""

    field: str
    column_name: str
    column_type: str
    n_values: int
    n_clashes: int
    n_null: int
    n_absent: int


FIELD_REPORT_SCHEMA = """
    field string, column_name string, column_type string, n_values bigint, n_clashes bigint, n_null bigint,
    n_absent bigint
"""


@dataclass(frozen=True)
class InferredSchema:
    """Inferred fields sorted by name, with counts of valid documents and of non-null strings that are not JSON objects."""

    fields: Sequence[InferredField]
    n_documents: int
    n_malformed: int


def infer_json_schema(
    df: DataFrame, column: str, max_fields: int = MAX_FIELDS
) -> InferredSchema:
    """Infer a schema from the values in ``column`` that are exactly one JSON object with no duplicate keys.

    Each field gets its most frequent type among string, number and boolean, with ties broken in that order. Arrays
    and objects are kept as JSON strings. Numbers are BIGINT if all are 64-bit integer literals, otherwise DOUBLE.
    JSON keys are case-sensitive, so column names that collide case-insensitively get a numeric suffix. More than
    ``max_fields`` fields raises ``ValueError``: such documents use keys as data and do not fit a tabular schema.
    """
    document = F.col(quoted(column))
    field_types = F.transform(
        F.map_entries(document),
        lambda entry: _make_field_type_struct(entry.key, _kind(entry.value)),
    )
    root_entry = _make_field_type_struct(
        F.lit(None).cast("string"),
        F.when(document.isNull(), "malformed").otherwise("object"),
    )
    parsed_df = df.filter(document.isNotNull()).select(
        _parse_json_object(document).alias(column)
    )
    entries = parsed_df.select(
        F.inline(F.array_append(F.coalesce(field_types, F.array()), root_entry))
    )
    type_counts = entries.groupBy("field").agg(
        *(
            F.count_if(F.col("kind") == json_type).alias(json_type)
            for json_type in _COUNTED_JSON_TYPES
        )
    )

    counts_by_field = {row.field: row for row in type_counts.take(max_fields + 2)}
    document_counts = counts_by_field.pop(None, Row(object=0, malformed=0))
    if len(counts_by_field) > max_fields:
        raise ValueError(
            f"The documents in {column} have more than {max_fields} different fields."
        )
    fields = []
    used_names = {name.lower() for name in df.columns if name != column}
    for name, counts in sorted(counts_by_field.items()):
        numeric_type = "DOUBLE" if counts.fraction else "BIGINT"
        sql_type_counts = {
            sql_type: sum(
                counts[json_type] for json_type in _JSON_TYPES_BY_SQL_TYPE[sql_type]
            )
            for sql_type in ("STRING", numeric_type, "BOOLEAN")
        }
        column_type = max(sql_type_counts, key=sql_type_counts.get)
        n_non_null = sum(sql_type_counts.values())
        column_name = _make_unique_name(name, used_names)
        used_names.add(column_name.lower())
        n_absent = document_counts.object - n_non_null - counts.null
        fields.append(
            InferredField(
                name,
                column_name,
                column_type,
                sql_type_counts[column_type],
                n_non_null - sql_type_counts[column_type],
                counts.null,
                n_absent,
            )
        )
    return InferredSchema(fields, document_counts.object, document_counts.malformed)


def flatten_documents(
    df: DataFrame, column: str, fields: Sequence[InferredField]
) -> DataFrame:
    """Expand ``column`` into typed columns, dropping rows without a valid document. Type mismatches become null."""
    document = F.col(quoted(column))
    other_columns = [quoted(name) for name in df.columns if name != column]

    def extract_field(field: InferredField) -> Column:
        value = document[field.field]
        matches_type = _kind(value).isin(_JSON_TYPES_BY_SQL_TYPE[field.column_type])
        return F.when(matches_type, value.cast(field.column_type)).alias(
            field.column_name
        )

    # Use explode to parse each document only once. Spark would push a filter below the projection and parse twice.
    parsed_df = df.select(
        *other_columns,
        F.explode(F.array_compact(F.array(_parse_json_object(document)))).alias(column),
    )
    return parsed_df.select(*other_columns, *map(extract_field, fields))


def count_distinct_values(df: DataFrame, fields: Sequence[InferredField]) -> DataFrame:
    """Return exact distinct counts per ``field`` of a flattened table in a single scan, omitting all-null fields."""

    def to_field_value_struct(field: InferredField) -> Column:
        value = F.col(quoted(field.column_name))
        return F.struct(
            F.lit(field.field),
            (value + 0.0 if field.column_type == "DOUBLE" else value).cast("string"),
        )

    unpivoted_df = df.select(
        F.inline(
            F.array(*map(to_field_value_struct, fields)).cast(
                "array<struct<field: string, value: string>>"
            )
        )
    )
    return (
        unpivoted_df.dropna()
        .distinct()
        .groupBy("field")
        .agg(F.count("*").alias("n_distinct"))
    )


def _parse_json_object(text: Column) -> Column:
    return F.when(
        is_json_object(text), F.try_parse_json(text).cast("map<string, variant>")
    )


def _kind(value: Column) -> Column:
    json_types = {
        "BIGINT": "integer",
        "DECIMAL": "fraction",
        "DOUBLE": "fraction",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *(F.lit(part) for entry in json_types.items() for part in entry)
    )
    return F.coalesce(
        type_map[F.substring_index(F.schema_of_variant(value), "(", 1)], F.lit("text")
    )


def _make_field_type_struct(field: Column, json_type: Column) -> Column:
    return F.struct(field.alias("field"), json_type.alias("kind"))


def _make_unique_name(name: str, used_names: Collection[str]) -> str:
    candidates = (
        f"{name}_{suffix}" if suffix > 1 or not name else name
        for suffix in range(1, len(used_names) + 2)
    )
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
