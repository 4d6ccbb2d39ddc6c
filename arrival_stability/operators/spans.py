"""Mergeable partial aggregates of changes in a departure estimate.

A *span* summarises consecutive observations of one series. Adjacent spans are merged by combining their
sums and min/max values and adding the delta between one span's last estimate and the next span's first.
A single observation is the smallest span, so the same rules merge observations into time slices and
then slices into series. This distributes a series of any length across many tasks, and a late-arriving
observation affects only its own slice. All sums use whole seconds, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.functions.clock import seconds_between
from arrival_stability.operators.timeline import (
    SAMPLE_INTERVAL,
    skewed_slice_splits_sql,
    split_index_sql,
    slice_number,
)
from arrival_stability.tables import ESTIMATE, FETCHED_AT, SCHEDULED_DEPARTURE

OBSERVATION_ORDER = (FETCHED_AT, ESTIMATE, SCHEDULED_DEPARTURE)

# Order is irrelevant among observations with equal timestamps, so those on a split point are salted into this many buckets.
_TIE_BUCKETS = 256

# Aggregate expression for each column when merging adjacent spans. `step` is the delta in seconds from the
# previous span and `previous` is that span's last estimate; both are null for the first span.
_MERGE_RULES = {
    "scheduled_departure": "max(if(previous IS NULL, scheduled_departure, NULL))",
    "first_estimated_departure": "max(if(previous IS NULL, first_estimated_departure, NULL))",
    "last_estimated_departure": "max(if(is_last, last_estimated_departure, NULL))",
    "first_ingestion_timestamp": "min(first_ingestion_timestamp)",
    "last_ingestion_timestamp": "max(last_ingestion_timestamp)",
    "min_estimated_departure": "min(min_estimated_departure)",
    "max_estimated_departure": "max(max_estimated_departure)",
    "update_count": "sum(update_count)",
    "min_offset": "min(min_offset)",
    "max_offset": "max(max_offset)",
    "offset_sum": "sum(offset_sum)",
    "offset_squares": "sum(offset_squares)",
    "min_lead": "min(min_lead)",
    "max_lead": "max(max_lead)",
    "lead_sum": "sum(lead_sum)",
    "reversals": "sum(reversals + if(first_estimated_departure < previous, 1, 0))",
    "whole_second_reversals": "sum(whole_second_reversals + if(step < 0, 1, 0))",
    "largest_rise": "max(greatest(largest_rise, step))",
    "largest_fall": "max(greatest(largest_fall, -step))",
    "movement": "sum(movement + coalesce(abs(step), 0))",
}
_STEP_AGGREGATE_COLUMNS = (
    "reversals",
    "whole_second_reversals",
    "largest_rise",
    "largest_fall",
    "movement",
)


def slice_spans(
    observations: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    extra_aggs: Mapping[str, str],
    distinct: bool = False,
) -> DataFrame:
    """Aggregate observations into one span per series, `slice_no` and `part_no`. Only skewed slices have multiple parts.

    `observations` must have the key, the three timestamps and a `weight` (the number of rows each represents), plus a
    `fingerprint` if those columns are not unique. `source` has the key and timestamps of the underlying rows and is
    sampled to detect skewed slices. The choice of split points does not affect the result. `extra_aggs` maps additional
    columns to their aggregate function, `min` or `max`. If `distinct` is set, observations are deduplicated first.
    """
    group_columns = [*key, "slice_no", "part_no"]
    sliced = _split_skewed_slices(observations, source, key).withColumn(
        "slice_no", slice_number(FETCHED_AT)
    )
    if distinct:
        sliced = _deduplicate_observations(
            sliced.select(*observations.columns, "slice_no", "part_no"), extra_aggs
        )
    return _merge_spans(
        _with_previous_estimate(
            sliced, group_columns, OBSERVATION_ORDER, ESTIMATE
        ).withColumns(_single_row_span_columns()),
        group_columns,
        extra_aggs,
    )


def merge_series_spans(
    slices: DataFrame, key: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Merge all slices of each series into a single span."""
    return _merge_spans(
        _with_previous_estimate(
            slices, key, ["slice_no", "part_no"], "last_estimated_departure"
        ),
        key,
        extra_aggs,
    )


def span_measure_columns() -> dict[str, Column]:
    """Return the column expressions for a span's drift measures, with durations in minutes."""
    count = F.col("update_count")
    offset_sum = F.col("offset_sum").cast("decimal(19,0)")
    variance = F.try_divide(
        (count * F.col("offset_squares") - offset_sum * offset_sum).cast("double")
        / count,
        count - 1,
    )
    measures_in_seconds = {
        "min_estimate_offset_minutes": F.col("min_offset"),
        "max_estimate_offset_minutes": F.col("max_offset"),
        "drift_minutes": seconds_between(
            "max_estimated_departure", "min_estimated_departure"
        ),
        "net_drift_minutes": seconds_between(
            "last_estimated_departure", "first_estimated_departure"
        ),
        "max_forward_jump_minutes": F.col("largest_rise"),
        "max_backward_jump_minutes": F.col("largest_fall"),
        "absolute_eta_movement_minutes": F.col("movement"),
        "prediction_volatility_minutes": F.sqrt(variance),
        "min_time_to_departure_minutes": F.col("min_lead"),
        "max_time_to_departure_minutes": F.col("max_lead"),
    }
    return {
        **{name: value / 60 for name, value in measures_in_seconds.items()},
        "avg_estimate_offset_minutes": F.col("offset_sum") / (count * 60),
        "avg_time_to_departure_minutes": F.col("lead_sum") / (count * 60),
        "monotonicity_violation_count": F.col("reversals"),
    }


def _split_skewed_slices(
    observations: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    slice_hash = F.xxhash64(*key, slice_number(FETCHED_AT))
    sort_key_sql = f"struct({', '.join(OBSERVATION_ORDER)})"
    sample = source.select(
        slice_hash.alias("slice_hash"), F.expr(sort_key_sql).alias("point")
    ).sample(1 / SAMPLE_INTERVAL, 0)
    split_points = source.sparkSession.sql(
        skewed_slice_splits_sql("{sample}"), sample=sample
    )
    salt_sql = (
        f"pmod(fingerprint, {_TIE_BUCKETS})"
        if "fingerprint" in observations.columns
        else "0"
    )
    part_offset_sql = (
        f"if(get(cuts, passed - 1) = {sort_key_sql}, {salt_sql}, {_TIE_BUCKETS})"
    )
    return (
        observations.withColumn("slice_hash", slice_hash)
        .join(F.broadcast(split_points), "slice_hash", "left")
        .withColumn("passed", F.expr(split_index_sql(sort_key_sql)))
        .selectExpr("*", f"passed * {_TIE_BUCKETS + 1} + {part_offset_sql} AS part_no")
    )


def _deduplicate_observations(
    sliced: DataFrame, extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Deduplicate observations, shuffling each part's shared columns once along with the set of its timestamps.

    This also keeps a part's rows adjacent, so the next shuffle compresses well. `distinct` would scatter them.

    The `extra_aggs` columns make up most of a row and only their min or max is needed. They are aggregated rather than
    grouped by, as Spark's sort stores a grouping column twice. One row per group gets the values; the rest get nulls.
    """
    observation_columns = [
        name for name in (*OBSERVATION_ORDER, "fingerprint") if name in sliced.columns
    ]
    group_columns = [
        name
        for name in sliced.columns
        if name not in (*observation_columns, *extra_aggs)
    ]
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in extra_aggs.items()
    ]
    return (
        sliced.groupBy(*group_columns)
        .agg(F.collect_set(F.struct(*observation_columns)).alias("own"), *agg_exprs)
        .select(
            *group_columns, *extra_aggs, F.posexplode("own").alias("place", "sighting")
        )
        .select(
            *group_columns,
            "sighting.*",
            *(
                F.when(F.col("place") == 0, F.col(name)).alias(name)
                for name in extra_aggs
            ),
        )
    )


def _single_row_span_columns() -> dict[str, Column]:
    weight = F.col("weight").cast("long")
    offset = seconds_between(ESTIMATE, SCHEDULED_DEPARTURE)
    lead_time = seconds_between(ESTIMATE, FETCHED_AT)
    estimate_columns = [
        f"{stat}_estimated_departure" for stat in ("first", "last", "min", "max")
    ]
    return {
        "scheduled_departure": F.col(SCHEDULED_DEPARTURE),
        **dict.fromkeys(estimate_columns, F.col(ESTIMATE)),
        **dict.fromkeys(
            ["first_ingestion_timestamp", "last_ingestion_timestamp"], F.col(FETCHED_AT)
        ),
        **dict.fromkeys(["min_offset", "max_offset"], offset),
        **dict.fromkeys(["min_lead", "max_lead"], lead_time),
        **dict.fromkeys(_STEP_AGGREGATE_COLUMNS, F.lit(0).cast("long")),
        "update_count": weight,
        "offset_sum": offset * weight,
        "offset_squares": (offset * weight).cast("decimal(19,0)") * offset,
        "lead_sum": lead_time * weight,
    }


def _with_previous_estimate(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    estimate_col: str,
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {
            "previous": F.lag(estimate_col).over(window),
            "is_last": F.isnull(F.lead(estimate_col).over(window)),
        }
    )


def _merge_spans(
    spans: DataFrame, group_columns: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    merge_rules = {
        **_MERGE_RULES,
        **{name: f"{agg_func}({name})" for name, agg_func in extra_aggs.items()},
    }
    return (
        spans.withColumn(
            "step", seconds_between("first_estimated_departure", "previous")
        )
        .groupBy(*group_columns)
        .agg(*(F.expr(f"{rule} AS {name}") for name, rule in merge_rules.items()))
    )
