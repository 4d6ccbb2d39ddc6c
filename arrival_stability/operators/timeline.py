"""Skew-resistant window operations for groups that are too large for a single task.

A window partitioned by group runs each group in one task, and a placeholder trip at a hub can account
for a third of the table. Each group is therefore split into time slices. Rows are sorted only within
their slice; values that depend on the rest of the group are computed from one summary row per slice and
joined back. The number of slices in a group is bounded by its time range, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arrival_stability.functions.clock import SECONDS_PER_HOUR, epoch_period_index
from arrival_stability.operators.ranking import with_global_rank
from arrival_stability.session import materialize

SLICE_SECONDS = SECONDS_PER_HOUR
MAX_SLICE_ROWS = 100_000

# A slice is skewed if a 1-in-`SAMPLE_INTERVAL` sample contains at least `SKEW_SAMPLE_THRESHOLD` of its rows; it is then
# split further at sampled rows. The two limits cap the broadcast of the split points at roughly 10 MB. A slice outside
# the `MAX_SKEWED_SLICES` largest is not split, and holds less than 0.1% of the table.
SAMPLE_INTERVAL = 32
SKEW_SAMPLE_THRESHOLD = 32
MAX_SKEWED_SLICES = 1_024
MAX_SPLIT_POINTS = 256

# The key is packed into a struct so that joins are null-safe and share one shuffle with the windows.
# Its hash comes first because Spark sorts much faster on a leading numeric column than on a struct.
_GROUP_KEY = ["_hash", "_group"]
_SLICE_KEY = [*_GROUP_KEY, "_slice"]


def slice_number(time_col: str) -> Column:
    """Return the index of the slice containing the timestamp. Slices start on the hour, so none spans two days."""
    return epoch_period_index(time_col, SLICE_SECONDS)


def skewed_slice_splits_sql(sample_relation: str) -> str:
    """Build SQL for each skewed slice's split points (`cuts`), from sampled rows with a `slice_hash` and sort key (`point`)."""
    return f"""
        SELECT slice_hash, filter(points, (point, place) -> place % ceil(size(points) / {MAX_SPLIT_POINTS}) = 0) AS cuts
        FROM (SELECT slice_hash, sort_array(collect_list(point)) AS points FROM {sample_relation} GROUP BY slice_hash)
        WHERE size(points) >= {SKEW_SAMPLE_THRESHOLD}
        ORDER BY size(points) DESC, slice_hash
        LIMIT {MAX_SKEWED_SLICES}
    """


def split_index_sql(sort_key_sql: str) -> str:
    """Build a SQL binary search that counts the `cuts` at or before a row's sort key, or yields 0 if `cuts` is null."""
    step_sizes = ", ".join(
        str(MAX_SPLIT_POINTS >> shift) for shift in range(MAX_SPLIT_POINTS.bit_length())
    )
    search_step_sql = f"(passed, step) -> if(try_element_at(cuts, passed + step) <= {sort_key_sql}, passed + step, passed)"
    return f"if(cuts IS NULL, 0, aggregate(array({step_sizes}), 0, {search_step_sql}))"


def with_previous_value(
    df: DataFrame, key: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the group's last non-null `value` before each row. Timestamps must be unique within a group."""
    sliced = _with_slice_key(df, key, slice_number(time_col))
    context = _build_slice_context(
        _aggregate_slices(
            sliced,
            {"_closing": F.max_by(value, F.when(F.isnotnull(value), F.col(time_col)))},
        ),
        context={
            "_carried": F.last("_closing", ignorenulls=True).over(
                _preceding_frame(_across_slices_window())
            )
        },
    )
    previous_in_slice = F.last(value, ignorenulls=True).over(
        _preceding_frame(_within_slice_window(time_col))
    )
    joined = sliced.withColumn("_nearby", previous_in_slice).join(context, _SLICE_KEY)
    return joined.select(
        *df.columns, F.coalesce("_nearby", "_carried").alias(output_col)
    )


def with_group_minimum(
    df: DataFrame,
    key: Sequence[str],
    slice_no: Column,
    value: Column,
    output_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the group's minimum `value` to each row. `slice_no` can be any number that subdivides the groups.

    If `df` is expensive to compute and its upstream rows give the same minimum, pass those as `among`.
    """
    context = _build_slice_context(
        _aggregate_slices(
            _with_slice_key(df if among is None else among, key, slice_no),
            {"_least": F.min(value)},
        ),
        context={
            output_col: F.min("_least").over(_unbounded_frame(_across_slices_window()))
        },
    )
    return (
        _with_slice_key(df, key, slice_no).join(context, _SLICE_KEY).drop(*_SLICE_KEY)
    )


def with_sequence(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    tiebreakers: Sequence[Column | str] = (),
    weight: str | None = None,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Number the rows of each group, ordered by `time_col`, then `value_col`, then `tiebreakers`.

    Adds a 1-based `row_no`, the group's `row_count`, and the last row's value as `final_value`. A row
    with a `weight` represents that many rows and gets the row number of the last of them.

    Duplicate rows are numbered individually and can cause skew on a single timestamp. If any time slice has
    more than `max_slice_rows` rows, the data is range-sorted first and sliced by position instead.
    """
    weighted_count = F.sum(weight) if weight else F.count("*")
    slice_aggs = {
        "_rows": F.count("*"),
        "_size": weighted_count,
        "_latest": F.max(F.struct(time_col, value_col)),
    }
    sliced = _with_slice_key(df, key, slice_number(time_col))
    slice_summaries = materialize(_aggregate_slices(sliced, slice_aggs))
    if (slice_summaries.agg(F.max("_rows")).first()[0] or 0) > max_slice_rows:
        ranked = with_global_rank(
            df, [*key, time_col, value_col, *tiebreakers], "_position"
        )
        sliced = _with_slice_key(
            ranked, key, F.floor(F.col("_position") / max_slice_rows)
        )
        slice_summaries = _aggregate_slices(sliced, slice_aggs)
    context = _build_slice_context(
        slice_summaries,
        context={
            "_before": F.coalesce(
                F.sum("_size").over(_preceding_frame(_across_slices_window())), F.lit(0)
            ),
            "row_count": F.sum("_size").over(_unbounded_frame(_across_slices_window())),
            "final_value": F.last(f"_latest.{value_col}").over(
                _unbounded_frame(_across_slices_window())
            ),
        },
    )
    running_count = weighted_count.over(
        _within_slice_window(time_col, value_col, *tiebreakers).rowsBetween(
            Window.unboundedPreceding, 0
        )
    )
    joined = sliced.withColumn("_so_far", running_count).join(context, _SLICE_KEY)
    return joined.select(
        *df.columns, F.expr("_before + _so_far AS row_no"), "row_count", "final_value"
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version_time_col: str,
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Versions must be unique per key and timestamp. Only the distinct timestamps of both sides are sorted, so the
    cost does not scale with events times versions, and wide rows are never sorted. Both inputs are read twice.
    """
    timestamps = (
        events.select(key, time_col)
        .unionByName(
            versions.select(
                key, F.col(version_time_col).alias(time_col), version_time_col
            ),
            allowMissingColumns=True,
        )
        .groupBy(key, time_col)
        .agg(F.max(version_time_col).alias(version_time_col))
    )
    effective_versions = with_previous_value(
        timestamps, [key], time_col, F.col(version_time_col), "_earlier"
    ).select(
        key, time_col, F.coalesce(version_time_col, "_earlier").alias(version_time_col)
    )
    return events.join(
        effective_versions.join(versions, [key, version_time_col]),
        [key, time_col],
        "left",
    )


def _with_slice_key(df: DataFrame, key: Sequence[str], slice_no: Column) -> DataFrame:
    return df.withColumns(
        {"_hash": F.xxhash64(*key), "_group": F.struct(*key), "_slice": slice_no}
    )


def _aggregate_slices(sliced: DataFrame, slice_aggs: Mapping[str, Column]) -> DataFrame:
    return sliced.groupBy(*_SLICE_KEY).agg(
        *(column.alias(name) for name, column in slice_aggs.items())
    )


def _build_slice_context(
    slice_summaries: DataFrame, context: Mapping[str, Column]
) -> DataFrame:
    """Return one row per slice with the `context` columns, computed from its group's slice summaries.

    The result grows with the input, so it is hinted for a sort-merge join, which also reuses the rows' sort order.
    """
    return (
        slice_summaries.withColumns(dict(context))
        .select(*_SLICE_KEY, *context)
        .hint("merge")
    )


def _within_slice_window(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy(*order_by)


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy(*_GROUP_KEY).orderBy("_slice")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
