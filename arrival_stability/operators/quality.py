"""Data quality checks (not-null, uniqueness and accepted values), run in a single scan per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for one table."""

    not_null: Sequence[str] = ()
    unique: str | None = None
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def tests(self) -> list[tuple[str, str]]:
        """The configured tests as (column name, test name) pairs."""
        return [
            *((column, NOT_NULL) for column in self.not_null),
            *([(self.unique, UNIQUE)] if self.unique else []),
            *((column, ACCEPTED_VALUES) for column in self.accepted_values),
        ]


def count_failures(
    df: DataFrame, expectations: Expectations
) -> dict[tuple[str, str], int]:
    """Count failures per test: null rows, distinct duplicated values, or distinct invalid values."""
    return summarize_findings(run_quality_checks(df, expectations), expectations)[1]


def summarize_findings(
    findings: DataFrame, expectations: Expectations
) -> tuple[int, dict[tuple[str, str], int]]:
    """Return the checked table's row count and its failure counts, as defined by `count_failures`."""
    failure_count = F.when(F.isnull("failing_value"), F.col("row_count")).otherwise(1)
    totals = {
        row[:2]: row[2]
        for row in findings.groupBy("column_name", "test_name")
        .agg(F.sum(failure_count))
        .collect()
    }
    return totals.get((None, None), 0), {
        test: totals.get(test, 0) for test in expectations.tests
    }


def run_quality_checks(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the `row_count` for each `column_name`, `test_name` and `failing_value`.

    Nulls are grouped as one value. An extra row with a null test name holds the total row count to avoid a second scan.
    """
    null_counts = {
        f"_nulls_{column}": F.count_if(F.isnull(column))
        for column in expectations.not_null
    }
    invalid_value_cols = {
        f"_stray_{column}": F.when(~F.col(column).isin(*values), F.col(column))
        for column, values in expectations.accepted_values.items()
    }
    grouping_sets = [
        [name]
        for name in ([expectations.unique] if expectations.unique else [])
        + list(invalid_value_cols)
    ] or [[]]
    grouping_cols = [name for grouping_set in grouping_sets for name in grouping_set]

    # Use one grouping set per tested column. Null counts are summed over the first set only.
    grouped = (
        df.withColumns(invalid_value_cols)
        .groupingSets(grouping_sets, *grouping_cols)
        .agg(
            F.count("*").alias("_rows"),
            (F.grouping(grouping_cols[0]) == 0 if grouping_cols else F.lit(True)).alias(
                "_in_first_set"
            ),
            *(count.alias(name) for name, count in null_counts.items()),
        )
    )
    if expectations.unique:
        # Nearly all values are unique, so collapse them into a single group with a null key.
        collapsed = grouped.withColumn(
            expectations.unique, F.when(F.col("_rows") > 1, F.col(expectations.unique))
        )
        grouped = collapsed.groupBy(*grouping_cols, "_in_first_set").agg(
            *(F.sum(name).alias(name) for name in ("_rows", *null_counts))
        )

    in_first_set = F.col("_in_first_set")
    row_count = F.col("_rows")
    null_value = F.lit(None)
    findings = [
        _finding_struct(None, None, null_value, F.when(in_first_set, row_count))
    ]
    for column in expectations.not_null:
        findings.append(
            _finding_struct(
                column,
                NOT_NULL,
                null_value,
                F.when(in_first_set, F.col(f"_nulls_{column}")),
            )
        )
    if column := expectations.unique:
        findings.append(
            _finding_struct(
                column, UNIQUE, F.col(column), F.when(F.isnotnull(column), row_count)
            )
        )
    for column, invalid_col in zip(
        expectations.accepted_values, invalid_value_cols, strict=True
    ):
        findings.append(
            _finding_struct(
                column,
                ACCEPTED_VALUES,
                F.col(invalid_col),
                F.when(F.isnotnull(invalid_col), row_count),
            )
        )
    return (
        grouped.select(F.inline(F.array(*findings)))
        .filter("row_count > 0")
        .groupBy("column_name", "test_name", "failing_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _finding_struct(
    column_name: str | None,
    test_name: str | None,
    failing_value: Column,
    row_count: Column,
) -> Column:
    string_fields = {
        "column_name": F.lit(column_name),
        "test_name": F.lit(test_name),
        "failing_value": failing_value,
    }
    return F.struct(
        *(value.cast("string").alias(name) for name, value in string_fields.items()),
        row_count.alias("row_count"),
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if any of `columns` is missing from `df`. Matching is case-insensitive."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise MissingColumnsError(
            f"The table lacks these columns: {', '.join(missing)}"
        )
