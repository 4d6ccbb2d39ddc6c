"""Schema conventions and shared helpers for document tables.

A document table has an integer `doc_id` and a `text` column. Null text is treated as empty. Rows that match on both
columns are the same document; rows that share only the id are different documents. Other columns are passed through,
unless an output column of the same name overwrites them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.session import new_scratch_path, temporary_setting, write_through

MIN_ID = -(2**63)


def sanitize_text(column: str = "text") -> Column:
    """Return the text with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def identity() -> Column:
    """Hash the id and text into a non-null join key that is not skewed by duplicate texts or repeated ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_bytes())


def seniority(column: str = "doc_id") -> Column:
    """Return the id as a document sort key, with nulls first. Use `identity` as the tiebreaker."""
    return F.coalesce(F.col(column).cast("long"), F.lit(MIN_ID))


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return `identity` and a `row` struct of the input columns, avoiding name collisions with intermediate columns."""
    return docs.select(identity().alias("identity"), F.struct("*").alias("row"))


def unnest_rows(frame: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, overwriting columns of the same name."""
    row_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in frame.schema["row"].dataType.names
    }
    return frame.select(
        *(
            row_cols | {name: value.alias(name) for name, value in output_cols.items()}
        ).values()
    )


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, so it is computed once and survives executor loss.

    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    spark = frame.sparkSession
    with temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return write_through(frame, new_scratch_path(spark, purpose))


def long_array_literal(values: list[int]) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return F.from_json(F.lit(str(values)), "array<long>")
