"""Helpers for model versions (editions): ``major.minor`` strings ordered numerically, so 1.10 follows 1.9."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_PATTERN = r"([0-9]{1,3})\.([0-9]{1,3})"
MINOR_VERSIONS_PER_MAJOR = 1000
INITIAL_VERSION = "1.1"

# Keywords that mark a change as a routine refresh, which bumps only the minor version.
ROUTINE_CHANGE_KEYWORDS = ("new data", "retrain", "RETRAIN")


def edition_order(edition: str) -> int:
    """Return the numeric sort key for a version string."""
    match = re.fullmatch(VERSION_PATTERN, edition)
    if not match:
        raise ValueError(f"An edition is major.minor, not {edition!r}.")
    return int(match[1]) * MINOR_VERSIONS_PER_MAJOR + int(match[2])


def edition_key(edition: Column) -> Column:
    """Return the numeric sort key for a version column, or null where the value is not ``major.minor``."""
    major, minor = (
        F.regexp_extract(edition, rf"\A{VERSION_PATTERN}\z", group_idx).try_cast("int")
        for group_idx in (1, 2)
    )
    return major * MINOR_VERSIONS_PER_MAJOR + minor


def next_version(
    previous_version: Column, previous_description: Column, new_description: Column
) -> Column:
    """Bump the minor version if the change description is unchanged or routine, otherwise the major version."""
    sort_key = edition_key(previous_version)
    major = F.floor(sort_key / MINOR_VERSIONS_PER_MAJOR)
    minor = sort_key % MINOR_VERSIONS_PER_MAJOR
    is_routine = (new_description == previous_description) | new_description.rlike(
        "|".join(ROUTINE_CHANGE_KEYWORDS)
    )
    return (
        F.when(sort_key.isNull(), INITIAL_VERSION)
        .when(is_routine, F.format_string("%d.%d", major, minor + 1))
        .otherwise(F.format_string("%d.1", major + 1))
    )
