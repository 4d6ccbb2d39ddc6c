"""Null-safe equi-joins: null keys match each other, as they do in a `groupBy`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key_cols}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all columns of `keys_df`."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no match in `keys_df`, joining on all columns of `keys_df`."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a typically small DataFrame and broadcast it if its estimated size is within `limit_bytes`.

    Broadcasting avoids shuffling the large side of a join. Above the limit, both sides go through a
    regular shuffle join, in which Spark can split skewed partitions.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return F.broadcast(materialized) if size_bytes <= limit_bytes else materialized


def build_key_lookup(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a batch's distinct keys, broadcast if small, for use with `semi_join` and `anti_join`."""
    return broadcast_if_small(df.select(*key_cols).distinct())
