"""Parsing and formatting helpers for numbers, lists and names stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_SUFFIX = "_model"


def quoted(name: str) -> str:
    """Quote a column name with backticks, since feature names may contain dots."""
    return "`" + name.replace("`", "``") + "`"


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``' -12.5 '``; return null for ``N/A``, ``49,000``, ``1e3``, etc."""
    return F.when(text.rlike(r"\A *-?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double"))


def split_list_string(text: Column) -> Column:
    """Split a list string such as ``['C10', 'C00']`` into entries, keeping quotes; null if not bracketed."""
    inner = F.trim(F.regexp_extract(text, r"(?s)\[(.*)\]", 1))
    entries = F.when(inner == "", F.array()).otherwise(F.split(inner, r"\s*,\s*"))
    return F.when(text.rlike(r"(?s)\A\s*\[.*\]\s*\z"), entries)


def unquote(entry: Column) -> Column:
    """Strip the surrounding quotes from a list entry."""
    return F.regexp_replace(entry, r"""(?s)\A(['"])(.*)\1\z""", "$2")


def entry_number(entry: Column) -> Column:
    """Parse an optionally quoted list entry as a finite number, returning null if it is not one."""
    unquoted = unquote(entry)
    return F.when(
        unquoted.rlike(r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"),
        unquoted.try_cast("double"),
    )


def parse_label_list(text: Column) -> Column:
    """Parse a list string into an array of strings."""
    return F.transform(split_list_string(text), unquote)


def list_numbers(text: Column) -> Column:
    """Parse a list string into an array of doubles, with null for each malformed entry."""
    return F.transform(split_list_string(text), entry_number)


def format_number_list(numbers: Column) -> Column:
    """Serialize an array of numbers in the log format: ``[3, 0.5, nan]``."""
    return F.concat(
        F.lit("["), F.array_join(numbers.cast("array<string>"), ", ", "nan"), F.lit("]")
    )


def format_label_list(labels: Column) -> Column:
    """Serialize a non-empty array of labels in the log format: ``['C10', 'C00']``."""
    return F.concat(F.lit("['"), F.array_join(labels, "', '"), F.lit("']"))


def product_of(model_name: Column) -> Column:
    """Extract the product name from a logged model name."""
    return F.regexp_replace(model_name, rf"{MODEL_SUFFIX}\z", "")


def base_feature(feature: Column) -> Column:
    """Strip one duplicate-column suffix (``_x``, ``_y`` or ``.1``) from a feature name."""
    return F.regexp_replace(feature, r"(_x|_y|\.1)\z", "")
