"""Route trust trends based on exact percentiles: hourly and rolling scores, backtests and anomalies.

Each job first aggregates the series to counts per drift value. Multi-day windows then explode those
counts rather than the individual series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.functions.clock import to_utc_timestamp_ntz, minutes_to_seconds
from arrival_stability.functions.grades import trust_grade
from arrival_stability.operators.joins import broadcast_if_small, null_safe_join
from arrival_stability.operators.marts import filter_named_routes
from arrival_stability.operators.quantiles import (
    nearest_rank,
    value_counts,
    find_values_at_ranks,
)
from arrival_stability.operators.series import ROUTE_KEY, SERIES_KEY
from arrival_stability.session import materialize

WEEK_DAYS = 7
ANOMALY_SCORE_THRESHOLD = 6
ANOMALY_MIN_SERIES = 10
MIN_SPREAD_SECONDS = 30

_SATURDAY = 5
_ROUTE_DAY_KEY = ["route_short_name", "service_date"]


def count_series_by_drift(
    metrics: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count the series of named routes per group and drift value, in seconds."""
    return value_counts(
        filter_named_routes(metrics), group_columns, minutes_to_seconds("drift_minutes")
    )


def compute_trust_from_counts(
    counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the series count, mean drift, exact p90 drift and trust grade for each group."""
    return (
        find_values_at_ranks(counts, group_columns, {"p90": nearest_rank(90)})
        .select(
            *group_columns,
            F.col("size").alias("observed_trip_count"),
            (F.col("total") / (F.col("size") * 60)).alias("avg_drift_minutes"),
            (F.col("p90") / 60).alias("p90_drift_minutes"),
        )
        .withColumns(trust_grade("p90_drift_minutes"))
        .drop("student_guidance")
    )


def compute_dated_route_trust(
    dated_metrics: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Compute route trust from series split by day and compare it with the score from undated series."""
    dated, undated = (
        compute_trust_from_counts(count_series_by_drift(df, ROUTE_KEY), ROUTE_KEY)
        for df in (dated_metrics, metrics)
    )
    baseline = undated.select(
        *ROUTE_KEY,
        F.col("observed_trip_count").alias("undated_trip_count"),
        F.col("eta_trust_score").alias("undated_trust_score"),
    )
    return null_safe_join(
        dated.drop("avg_drift_minutes"), baseline, ROUTE_KEY, "left"
    ).withColumn(
        "score_change", F.col("eta_trust_score") - F.col("undated_trust_score")
    )


def compute_hourly_route_trust(dated_metrics: DataFrame) -> DataFrame:
    """Compute route trust per scheduled UTC hour, separately for weekdays and weekends."""
    scheduled_utc = to_utc_timestamp_ntz("scheduled_departure")
    hourly_metrics = dated_metrics.withColumns(
        {
            "is_weekend": F.weekday(scheduled_utc) >= _SATURDAY,
            "hour_of_day": F.hour(scheduled_utc),
        }
    )
    group_columns = ["route_short_name", "is_weekend", "hour_of_day"]
    return compute_trust_from_counts(
        count_series_by_drift(hourly_metrics, group_columns), group_columns
    )


def compute_rolling_route_trust(
    metrics: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Compute each route's trust over the `window_days` up to and including each of its service dates."""
    daily_counts = _count_daily_drift(metrics)
    route_window = Window.partitionBy("route_short_name").orderBy("service_date")
    return (
        compute_trust_from_counts(
            _expand_to_rolling_windows(daily_counts, 0, window_days - 1), _ROUTE_DAY_KEY
        )
        .drop("avg_drift_minutes")
        .withColumn("previous_label", F.lag("eta_trust_label").over(route_window))
    )


def backtest_buffers(metrics: DataFrame, lookback_days: int = WEEK_DAYS) -> DataFrame:
    """Count the series per route and day covered by the buffer suggested from the preceding `lookback_days`."""
    daily_counts = _count_daily_drift(metrics)
    history = compute_trust_from_counts(
        _expand_to_rolling_windows(daily_counts, 1, lookback_days), _ROUTE_DAY_KEY
    ).select(
        *_ROUTE_DAY_KEY,
        F.col("observed_trip_count").alias("history_trips"),
        "suggested_buffer_minutes",
    )
    is_covered = F.col("value") <= F.col("suggested_buffer_minutes").cast("long") * 60
    return (
        daily_counts.join(history, _ROUTE_DAY_KEY, "left")
        .fillna({"history_trips": 0})
        .groupBy(*history.columns)
        .agg(
            F.sum("frequency").alias("observed_trips"),
            F.sum(is_covered.cast("int") * F.col("frequency")).alias("covered_trips"),
        )
        .withColumn("covered_share", F.col("covered_trips") / F.col("observed_trips"))
    )


def detect_drift_anomalies(
    metrics: DataFrame,
    min_score: float = ANOMALY_SCORE_THRESHOLD,
    min_series: int = ANOMALY_MIN_SERIES,
) -> DataFrame:
    """Return series whose drift is more than `min_score` median absolute deviations (MAD) above the route median."""
    route_key = ["route_short_name"]
    series = materialize(
        filter_named_routes(metrics).select(*SERIES_KEY, "drift_minutes")
    )
    counts = count_series_by_drift(series, route_key)
    medians = find_values_at_ranks(
        counts, route_key, {"median": nearest_rank(50)}
    ).filter(F.col("size") >= min_series)
    abs_deviations = materialize(
        counts.join(medians, route_key).select(
            *route_key,
            "median",
            F.abs(F.col("value") - F.col("median")).alias("value"),
            "frequency",
        )
    )
    route_stats = find_values_at_ranks(
        abs_deviations, [*route_key, "median"], {"deviation": nearest_rank(50)}
    )

    excess_drift = minutes_to_seconds("drift_minutes") - F.col("median")
    spread = F.greatest("deviation", F.lit(MIN_SPREAD_SECONDS))
    return (
        series.join(broadcast_if_small(route_stats), route_key)
        .filter(excess_drift > spread * min_score)
        .select(
            *series.columns,
            (F.col("median") / 60).alias("route_median_minutes"),
            (spread / 60).alias("route_spread_minutes"),
            (excess_drift / spread).alias("anomaly_score"),
        )
    )


def _count_daily_drift(metrics: DataFrame) -> DataFrame:
    return materialize(
        count_series_by_drift(
            metrics.withColumn("service_date", F.col("first_ingestion_date")),
            _ROUTE_DAY_KEY,
        )
    )


def _expand_to_rolling_windows(
    daily_counts: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Replicate each day's counts to the route's service dates `start_offset` to `end_offset` days later."""
    target_dates = F.sequence(
        F.date_add("service_date", start_offset), F.date_add("service_date", end_offset)
    )
    service_days = daily_counts.select(*_ROUTE_DAY_KEY).distinct()
    return daily_counts.withColumn("service_date", F.explode(target_dates)).join(
        service_days, _ROUTE_DAY_KEY, "left_semi"
    )
