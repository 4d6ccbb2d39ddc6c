"""Global row numbering and ranking without shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.session import materialize


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [F.asc_nulls_last(name) for name in names]


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "sort_rank"
) -> DataFrame:
    """Sort by `order_by` and add a 1-based global row number as the first column.

    After a range-partitioned sort, each partition numbers its own rows. Only per-partition statistics are
    collected, to compute the global offsets. Ties are broken by source partition ID, which spreads
    skewed sort keys across partitions. The sorted result is materialised because range boundaries
    are sampled and could change on recomputation.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed_df = materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - min_row_id
        next_rank += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<long>"), "_range")
    return indexed_df.select((F.col("_place") + offset).alias(rank_col), *df.columns)


def top(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows, numbered in `sort_rank`. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("sort_rank"), "*"
    )


def first_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row in ascending order, nulls last. Uses partial aggregation before the shuffle."""
    sort_key = F.struct(
        *(part for column in order_by for part in (F.isnull(column), column))
    )
    return _reduce_per_group(df, key, lambda row: F.min_by(row, sort_key))


def last_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's last row in ascending order, nulls first. Uses partial aggregation before the shuffle."""
    return _reduce_per_group(df, key, lambda row: F.max_by(row, F.struct(*order_by)))


def _reduce_per_group(
    df: DataFrame, key: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_fn(non_key_struct).alias("_chosen"))
        .select(*key, "_chosen.*")
    )
