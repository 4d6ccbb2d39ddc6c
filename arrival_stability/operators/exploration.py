"""Datasets for the exploration charts: drift distribution, route and stop profiles, and trip lifecycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import (
    exact_minutes_between,
    mean_minutes,
    minutes_to_seconds,
)
from arrival_stability.functions.grades import chart_stop_label, display_grade
from arrival_stability.functions.text import first_non_empty
from arrival_stability.operators.marts import drift_percentiles, filter_named_routes
from arrival_stability.operators.quantiles import (
    nearest_rank,
    value_counts,
    find_values_at_ranks,
)
from arrival_stability.operators.ranking import (
    first_per_group,
    nulls_last,
    with_global_rank,
    top,
)
from arrival_stability.operators.series import SERIES_KEY
from arrival_stability.operators.timeline import slice_number, with_group_minimum
from arrival_stability.session import materialize, create_small_df
from arrival_stability.tables import (
    COUNTDOWN,
    ESTIMATE,
    FETCHED_AT,
    SCHEDULED_DEPARTURE,
)

TOP_N = 15
MIN_TRIPS = 2
HISTOGRAM_BINS = 30
FEATURED_MIN_UPDATES = 5

_HISTOGRAM_SCHEMA = (
    "bin_no int, lower_minutes double, upper_minutes double, observed_trips bigint"
)


def build_overview(metrics: DataFrame, raw: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the collected data."""
    series_stats = metrics.agg(
        F.count("*").alias("observed_trip_metrics"),
        F.count_distinct("route_short_name").alias("observed_routes"),
        F.count_distinct("stop_id").alias("observed_stops"),
        *drift_percentiles(50, 90),
    ).withColumnsRenamed(
        {"p50_drift_minutes": "median_drift", "p90_drift_minutes": "p90_drift"}
    )
    raw_stats = raw.agg(
        F.struct(
            F.count("*").alias("raw_snapshot_rows"),
            F.count_distinct("run_id").alias("ingestion_runs"),
        )
    )
    return series_stats.withColumn("of_raw", raw_stats.scalar()).select(
        *series_stats.columns, "of_raw.*"
    )


def compute_drift_histogram(
    metrics: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count series in equal-width bins from the minimum to the maximum drift, including empty bins.

    Bins are assigned in integer arithmetic, so a drift on an inner edge always goes to the upper bin.
    If all drifts are equal, the range extends half a minute on each side.
    """
    counts = materialize(value_counts(metrics, [], minutes_to_seconds("drift_minutes")))
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_small_df(metrics.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 30, high + 30

    def bin_edge(index: Column) -> Column:
        return (index * (high - low) + low * bins) / (bins * 60)

    bin_index = F.call_function("div", (F.col("value") - low) * bins, F.lit(high - low))
    all_bins = metrics.sparkSession.range(bins, numPartitions=1).select("id", F.lit(0))
    return (
        counts.select(F.least(bin_index, F.lit(bins - 1)).alias("place"), "frequency")
        .union(all_bins)
        .groupBy("place")
        .agg(F.sum("frequency").alias("observed_trips"))
        .select(
            (F.col("place") + 1).cast("int").alias("bin_no"),
            bin_edge(F.col("place")).alias("lower_minutes"),
            bin_edge(F.col("place") + 1).alias("upper_minutes"),
            "observed_trips",
        )
        .orderBy("bin_no")
    )


def compute_exact_drift_quantiles(metrics: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of drift, interpolating linearly between adjacent ranks."""
    percentiles = {"median_drift": 50, "p90_drift": 90}

    def make_rank_fn(percentile: int, offset: int):
        return lambda size: F.least(
            F.call_function("div", (size - 1) * percentile, F.lit(100)) + offset, size
        )

    def interpolate(name: str, percentile: int) -> Column:
        lower = F.col(f"below_{name}")
        upper = F.col(f"above_{name}")
        weight_pct = (F.col("size") - 1) * percentile % 100
        return ((lower * 100 + (upper - lower) * weight_pct) / (100 * 60)).alias(name)

    ranks = {
        f"{side}_{name}": make_rank_fn(percentile, offset)
        for name, percentile in percentiles.items()
        for side, offset in (("below", 1), ("above", 2))
    }
    return find_values_at_ranks(
        value_counts(metrics, [], minutes_to_seconds("drift_minutes")), [], ranks
    ).select(
        F.col("size").alias("observed_trips"),
        *(interpolate(*quantile) for quantile in percentiles.items()),
    )


def profile_route_drift(metrics: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return drift statistics per route name with at least `min_trips` series, ranked by descending p90."""
    extra_aggs = [
        *drift_percentiles(50, 90),
        F.avg("update_count").alias("avg_update_count"),
    ]
    routes = _aggregate_drift(
        filter_named_routes(metrics), ["route_short_name"], extra_aggs, min_trips
    )
    return with_global_rank(routes, _p90_sort_order("route_short_name"))


def profile_stop_drift(metrics: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return drift statistics per stop ID and name with at least `min_trips` series, ranked by descending p90."""
    return with_global_rank(
        _aggregate_stop_drift(metrics, min_trips),
        _p90_sort_order("stop_id", "stop_name"),
    )


def get_top_drift_routes(
    metrics: DataFrame, count: int = TOP_N, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Return the top `count` routes as ranked by `profile_route_drift`."""
    routes = _aggregate_drift(
        filter_named_routes(metrics),
        ["route_short_name"],
        drift_percentiles(90),
        min_trips,
    )
    return top(routes, _p90_sort_order("route_short_name"), count).drop(
        "avg_drift_minutes"
    )


def get_top_drift_stops(
    metrics: DataFrame, count: int = TOP_N, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Return the top `count` stops as ranked by `profile_stop_drift`, with chart labels."""
    label = chart_stop_label("stop_name", "stop_id").alias("stop_label")
    return top(
        _aggregate_stop_drift(metrics, min_trips),
        _p90_sort_order("stop_id", "stop_name"),
        count,
    ).select(
        "sort_rank",
        "stop_id",
        "stop_name",
        label,
        "observed_trips",
        "p90_drift_minutes",
    )


def rank_trips_by_drift(metrics: DataFrame) -> DataFrame:
    """Rank all series by descending drift."""
    return with_global_rank(
        metrics.select(*SERIES_KEY, "drift_minutes", "update_count"),
        _drift_sort_order(),
    )


def select_featured_trip(metrics: DataFrame, route_text: str = "") -> DataFrame:
    """Select the highest-drift series that has enough updates and a route name containing `route_text`.

    Falls back to the highest-drift series overall if none qualifies.
    """
    is_candidate = (F.col("update_count") >= FEATURED_MIN_UPDATES) & F.contains(
        F.coalesce("route_short_name", F.lit("")), F.lit(route_text)
    )
    return top(metrics, [is_candidate.desc(), *_drift_sort_order()], 1).select(
        "stop_id",
        "trip_id",
        first_non_empty("route_short_name", default="Unknown route").alias(
            "route_label"
        ),
        first_non_empty("stop_name", "stop_id", default="").alias("stop_label"),
        "drift_minutes",
        "update_count",
    )


def build_featured_trip_lifecycle(
    metrics: DataFrame, raw: DataFrame, route_text: str = ""
) -> DataFrame:
    """Return the featured trip's estimate at each poll. Its IDs are pushed down to the raw scan as literal filters."""
    column_names = ("stop_id", "trip_id", "route_label", "stop_label")
    featured = select_featured_trip(metrics, route_text).first() or dict.fromkeys(
        column_names
    )
    stop_id, trip_id, *labels = (
        F.lit(featured[name]).cast("string").alias(name) for name in column_names
    )
    lifecycle = build_trip_lifecycles(
        raw.filter((F.col("stop_id") == stop_id) & (F.col("trip_id") == trip_id))
    )
    return lifecycle.select("stop_id", "trip_id", *labels, *lifecycle.columns[2:])


def build_trip_lifecycles(raw: DataFrame) -> DataFrame:
    """Return one row per trip, stop and poll, with the final observed estimate. Routes are ignored."""
    key_cols = ["stop_id", "trip_id"]
    value_cols = [ESTIMATE, SCHEDULED_DEPARTURE, COUNTDOWN]
    estimates = raw.select(*key_cols, FETCHED_AT, *value_cols).filter(
        F.isnotnull("stop_id") & F.isnotnull("trip_id") & F.isnotnull(ESTIMATE)
    )
    polls = first_per_group(estimates, [*key_cols, FETCHED_AT], value_cols)
    final_estimate = F.col(f"final.{ESTIMATE}")
    final_schedule = F.col(f"final.{SCHEDULED_DEPARTURE}")
    latest_first = F.struct(
        -F.unix_micros(FETCHED_AT),
        ESTIMATE,
        F.isnull(SCHEDULED_DEPARTURE),
        SCHEDULED_DEPARTURE,
    )
    return with_group_minimum(
        polls,
        key_cols,
        slice_number(FETCHED_AT),
        latest_first,
        "final",
        among=estimates,
    ).select(
        *polls.columns,
        exact_minutes_between(ESTIMATE, SCHEDULED_DEPARTURE).alias(
            "offset_from_schedule_minutes"
        ),
        exact_minutes_between(ESTIMATE, FETCHED_AT).alias("time_before_eta_minutes"),
        final_estimate.alias("final_observed_eta"),
        exact_minutes_between(final_estimate, final_schedule).alias(
            "final_observed_offset"
        ),
    )


def compute_stop_display_grades(metrics: DataFrame) -> DataFrame:
    """Compute each stop's exact 90th percentile of drift, with a display grade and chart label."""
    name_cols = ("stop_display_name", "stop_name")
    name_aggs = [F.max(name).alias(name) for name in name_cols]
    counts = materialize(
        metrics.groupBy(
            "stop_id", minutes_to_seconds("drift_minutes").alias("value")
        ).agg(F.count("*").alias("frequency"), *name_aggs)
    )
    return (
        find_values_at_ranks(counts, ["stop_id"], {"p90": nearest_rank(90)})
        .join(counts.groupBy("stop_id").agg(*name_aggs), "stop_id")
        .select(
            "stop_id",
            chart_stop_label(*name_cols, "stop_id").alias("stop_label"),
            (F.col("p90") / 60).alias("p90_drift_minutes"),
        )
        .withColumns(display_grade("p90_drift_minutes"))
    )


def _aggregate_stop_drift(metrics: DataFrame, min_trips: int) -> DataFrame:
    return _aggregate_drift(
        metrics, ["stop_id", "stop_name"], drift_percentiles(90), min_trips
    )


def _aggregate_drift(
    metrics: DataFrame, key_cols: list[str], extra_aggs: list[Column], min_trips: int
) -> DataFrame:
    return (
        metrics.groupBy(*key_cols)
        .agg(
            F.count("*").alias("observed_trips"),
            mean_minutes("drift_minutes").alias("avg_drift_minutes"),
            *extra_aggs,
        )
        .filter(F.col("observed_trips") >= min_trips)
    )


def _p90_sort_order(*key_cols: str) -> list[Column]:
    return [F.desc("p90_drift_minutes"), *nulls_last(*key_cols)]


def _drift_sort_order() -> list[Column]:
    return [F.desc("drift_minutes"), F.desc("update_count"), *nulls_last(*SERIES_KEY)]
