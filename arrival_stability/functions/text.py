"""Text cleaning and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WHITESPACE_PATTERN = r"(?U)^\s+|(?<!\s)\s+\z"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` would keep tabs and line breaks."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def first_non_empty(*columns: Column | str, default: str) -> Column:
    """Return the first string that is neither null nor empty, or `default` if there is none."""
    return F.coalesce(
        *(F.nullif(column, F.lit("")) for column in columns), F.lit(default)
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash functions skip nulls, so null indicators are hashed too."""
    return F.expr(fingerprint_sql(columns))


def fingerprint_sql(columns: Sequence[str]) -> str:
    """Return the `fingerprint` expression as a SQL string, for use in views."""
    return "xxhash64({})".format(
        ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    )
