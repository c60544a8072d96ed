"""Helpers for SQL queries, Parquet export, CSV lookup tables and JSON parsing."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.text import quoted

ORDER_DOCUMENT_SCHEMA = (
    "order_id bigint, amount bigint, status string, venue string, memo string"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query over named DataFrames and lowercase the result's column names.

    ``:name`` parameters are bound as values, never interpolated into the SQL. The table names are
    scoped to this query.
    """
    dfs = {f"table{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (TABLE {{{key}}})"
        for name, key in zip(tables, dfs, strict=True)
    )
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    result_df = spark.sql(
        f"WITH {ctes} ({escaped_sql}\n)" if tables else sql,
        dict(parameters or {}),
        **dfs,
    )
    return lower_case_columns(result_df)


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file with an explicit schema, failing on any header or value that does not match it."""
    return spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def is_json_object(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON object. Null input returns false."""

    def parse_array_size(suffix: str) -> Column:
        return F.array_size(
            F.from_json(
                F.concat(F.lit("["), text, F.lit(suffix)),
                "array<string>",
                STRICT_JSON_OPTIONS,
            )
        )

    # Spark's JSON functions ignore trailing content after the first value. Wrapping the text in an array
    # forces them to parse it, and the second suffix catches input that closes the array itself.
    is_single_value = (parse_array_size("]") == 1) & (parse_array_size(",0]") == 2)
    return (text.rlike(r"\A\s*\{") & is_single_value).eqNullSafe(True)


def parse_documents(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Replace a column of flat JSON documents with a ``well_formed`` flag and the fields in ``schema``.

    A numeric field of the wrong type becomes null without affecting the other fields. If the string is
    not exactly one JSON object, every field is null.
    """
    document = F.col(column)
    other_columns = [quoted(name) for name in df.columns if name != column]
    return (
        df.withColumn("well_formed", is_json_object(document))
        .withColumn(
            "_fields", F.when(F.col("well_formed"), F.from_json(document, schema))
        )
        .select(*other_columns, "well_formed", "_fields.*")
    )
