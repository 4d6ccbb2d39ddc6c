"""Exact quantiles for groups of any size.

Rows are first counted per value, with partial aggregation before the shuffle. The counts are then
grouped into buckets (the `band` column) of at most `BUCKET_WIDTH` adjacent values. A cumulative sum over
a group's buckets locates the one containing the target rank, and only that bucket is searched. No single
task has to process all of a group's rows, or even all of its distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.operators.joins import null_safe_join

BUCKET_WIDTH = 4_096
BUCKETS_PER_LOG_UNIT = 512

RankFunction = Callable[[Column], Column]


def nearest_rank(percent: int) -> RankFunction:
    """Return a function that computes the nearest rank, ceil(size * percent / 100), using integer arithmetic."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def value_counts(df: DataFrame, key: Sequence[str], value: Column) -> DataFrame:
    """Return the `frequency` of each non-null `value` in each group."""
    values = df.select(*key, value.alias("value")).filter("value IS NOT NULL")
    return values.groupBy(*key, "value").agg(F.count("*").alias("frequency"))


def find_values_at_ranks(
    counts: DataFrame, key: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return each group's `size`, the `total` of its values, and the value at each of `ranks`.

    `counts` must have the `value_counts` schema with integer values; a value may appear in several rows. It is
    read twice, so it should be cheap to compute or materialised. Ranks are 1-based, in ascending value order.
    """
    return _search_buckets(
        counts.withColumn("band", F.floor(F.col("value") / BUCKET_WIDTH)), key, ranks
    )


def find_double_values_at_ranks(
    counts: DataFrame, key: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Like `find_values_at_ranks`, but for finite doubles. Log-scale buckets keep the bucket count bounded."""
    bucket = F.signum("value") * F.floor(F.log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    return _search_buckets(counts.withColumn("band", bucket.cast("long")), key, ranks)


def _search_buckets(
    bucketed_counts: DataFrame, key: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    group_window = Window.partitionBy(*key)
    buckets = (
        bucketed_counts.groupBy(*key, "band")
        .agg(
            F.expr("sum(frequency) AS band_size"),
            F.expr("sum(value * frequency) AS band_total"),
        )
        .withColumns(
            {
                "size": F.sum("band_size").over(group_window),
                "total": F.sum("band_total").over(group_window),
                "below": F.sum("band_size").over(group_window.orderBy("band"))
                - F.col("band_size"),
            }
        )
    )
    local_ranks = {
        name: rank_fn(F.col("size")) - F.col("below") for name, rank_fn in ranks.items()
    }
    rank_in_bucket = [
        local_rank.between(1, F.col("band_size")) for local_rank in local_ranks.values()
    ]
    target_buckets = buckets.filter(F.array_contains(F.array(*rank_in_bucket), True))

    cumulative_count = F.sum("frequency").over(
        Window.partitionBy(*key, "band").orderBy("value")
    )
    candidates = null_safe_join(
        bucketed_counts, target_buckets, [*key, "band"]
    ).withColumn("reached", cumulative_count)
    return candidates.groupBy(*key).agg(
        F.expr("coalesce(max(size), 0) AS size"),
        F.expr("max(total) AS total"),
        *(
            F.min(F.when(F.col("reached") >= local_rank, F.col("value"))).alias(name)
            for name, local_rank in local_ranks.items()
        ),
    )
