"""Drift metrics: how the estimated departure of a trip at a stop changes between polls.

The observations of a trip at a stop form a *series*. The actual departure is never observed, so all
metrics measure stability, not accuracy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import (
    minutes_between,
    timestamp_or_now,
    to_utc_date,
)
from arrival_stability.functions.text import fingerprint
from arrival_stability.operators.spans import (
    OBSERVATION_ORDER,
    merge_series_spans,
    slice_spans,
    span_measure_columns,
)
from arrival_stability.tables import (
    ESTIMATE,
    RAW_COLUMNS,
    SCHEDULED_DEPARTURE,
    STOP_ATTRIBUTES,
)

ROUTE_KEY = ("route_id", "route_short_name")
SERIES_KEY = ("stop_id", "trip_id", *ROUTE_KEY)
DATED_SERIES_KEY = (*SERIES_KEY, "scheduled_date")
MIN_SNAPSHOTS = 2

_FETCH_TIME_COLUMNS = ("first_ingestion_timestamp", "last_ingestion_timestamp")
_ESTIMATE_STATS = ("first", "last", "min", "max")
_OFFSET_COLUMNS = tuple(
    f"{stat}_estimate_offset_minutes" for stat in ("avg", "min", "max")
)
_LEAD_TIME_COLUMNS = tuple(
    f"{stat}_time_to_departure_minutes" for stat in ("avg", "min", "max")
)
_STEP_COLUMNS = (
    "update_count",
    "monotonicity_violation_count",
    "max_forward_jump_minutes",
    "max_backward_jump_minutes",
)
MEASURE_COLUMNS = (
    "scheduled_departure",
    *_FETCH_TIME_COLUMNS,
    *(f"{stat}_estimated_departure" for stat in _ESTIMATE_STATS),
    *_OFFSET_COLUMNS,
    "drift_minutes",
    "net_drift_minutes",
    *_STEP_COLUMNS,
    "absolute_eta_movement_minutes",
    "prediction_volatility_minutes",
    *_LEAD_TIME_COLUMNS,
)


def filter_complete_snapshots(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null stop, trip, scheduled departure and estimate. The route may be null."""
    return raw.filter(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in ("stop_id", "trip_id", SCHEDULED_DEPARTURE, ESTIMATE)
        )
    )


def get_stop_attribute_columns(df: DataFrame) -> list[str]:
    """Return the stop attribute columns present in the DataFrame."""
    existing_columns = set(df.columns)
    return [name for name in STOP_ATTRIBUTES if name in existing_columns]


def sightings(raw: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Project complete raw rows to the series key, timestamps, `attributes` and a full-row fingerprint.

    The fingerprint allows exact duplicates to be dropped without shuffling the source JSON. Two
    different rows are treated as duplicates only if their key and timestamps match and their 64-bit
    fingerprints also collide.
    """
    return filter_complete_snapshots(raw).select(
        *SERIES_KEY,
        *OBSERVATION_ORDER,
        "ingestion_date",
        *attributes,
        fingerprint(RAW_COLUMNS).alias("fingerprint"),
    )


def drift_metrics(
    raw: DataFrame,
    *,
    attributes: Sequence[str] = STOP_ATTRIBUTES,
    min_snapshots: int = MIN_SNAPSHOTS,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Compute range, net movement, reversals, jumps and volatility per series, ignoring exact duplicates.

    Spark cannot prune columns through the deduplication, so callers that need only some of the
    stop attributes should list them in `attributes`.
    """
    slices = aggregate_metric_slices(sightings(raw, attributes))
    return merge_metric_slices(
        slices, min_snapshots=min_snapshots, computed_at=computed_at
    )


def aggregate_metric_slices(observations: DataFrame) -> DataFrame:
    """Aggregate `sightings` rows into mergeable summaries per series and slice (stage one of `drift_metrics`)."""
    ingestion_date = F.col("ingestion_date")
    weighted = observations.withColumns(
        {
            "weight": F.lit(1),
            "first_ingestion_date": ingestion_date,
            "last_ingestion_date": ingestion_date,
        }
    )
    return slice_spans(
        weighted, observations, SERIES_KEY, _carried(observations), distinct=True
    )


def merge_metric_slices(
    slices: DataFrame,
    *,
    min_snapshots: int = MIN_SNAPSHOTS,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Merge slice summaries into metrics (stage two of `drift_metrics`). Requires all slices of each series."""
    return _finalize_spans(
        merge_series_spans(slices, SERIES_KEY, _carried(slices)), min_snapshots
    ).select(
        _metric_key().alias("metric_key"),
        "first_ingestion_date",
        "last_ingestion_date",
        "stop_id",
        *get_stop_attribute_columns(slices),
        "trip_id",
        *ROUTE_KEY,
        *MEASURE_COLUMNS,
        timestamp_or_now(computed_at).alias("metric_computed_at"),
    )


def compute_compact_drift_metrics(
    raw: DataFrame,
    *,
    min_snapshots: int = MIN_SNAPSHOTS,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Compute a narrower set of metrics that counts duplicate rows and detects reversals at whole-second precision."""
    weighted = (
        filter_complete_snapshots(raw)
        .groupBy(*SERIES_KEY, *OBSERVATION_ORDER)
        .agg(F.count("*").alias("weight"), F.min("stop_name").alias("stop_name"))
        .withColumn(
            "first_named",
            F.when(F.isnotnull("stop_name"), F.struct(*OBSERVATION_ORDER, "stop_name")),
        )
    )
    return compute_series_measures(
        weighted,
        filter_complete_snapshots(raw),
        SERIES_KEY,
        min_snapshots,
        {"first_named": "min"},
    ).select(
        "stop_id",
        "first_named.stop_name",
        "trip_id",
        *ROUTE_KEY,
        F.col("scheduled_departure").alias(SCHEDULED_DEPARTURE),
        *_FETCH_TIME_COLUMNS,
        *(
            F.col(f"{stat}_estimated_departure").alias(f"{stat}_{ESTIMATE}")
            for stat in _ESTIMATE_STATS
        ),
        *_OFFSET_COLUMNS,
        "drift_minutes",
        "update_count",
        F.col("whole_second_reversals").alias("monotonicity_violation_count"),
        "max_forward_jump_minutes",
        "max_backward_jump_minutes",
        *_LEAD_TIME_COLUMNS,
        timestamp_or_now(computed_at).alias("metric_computed_at"),
    )


def dated_drift_metrics(
    raw: DataFrame, *, min_snapshots: int = MIN_SNAPSHOTS
) -> DataFrame:
    """Compute metrics that are not inflated by trip ids reused across days or by re-ingested files.

    The scheduled date is added to the key, and rows are deduplicated on key and timestamps across runs.
    """
    observations = filter_complete_snapshots(raw).select(
        *SERIES_KEY,
        *OBSERVATION_ORDER,
        to_utc_date(SCHEDULED_DEPARTURE).alias("scheduled_date"),
    )
    deduplicated = observations.distinct().withColumn("weight", F.lit(1))
    return compute_series_measures(
        deduplicated, observations, DATED_SERIES_KEY, min_snapshots
    ).select(
        *DATED_SERIES_KEY,
        "scheduled_departure",
        "update_count",
        "drift_minutes",
        "net_drift_minutes",
        "absolute_eta_movement_minutes",
        F.col("whole_second_reversals").alias("monotonicity_violation_count"),
    )


def compute_series_measures(
    weighted: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    min_snapshots: int,
    extra_aggs: Mapping[str, str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Compute `MEASURE_COLUMNS` from weighted observations for any series key. See `slice_spans` for the arguments."""
    extra_aggs = extra_aggs or {}
    return _finalize_spans(
        merge_series_spans(
            slice_spans(weighted, source, key, extra_aggs, distinct), key, extra_aggs
        ),
        min_snapshots,
    )


def series_ranges(raw: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Compute min/max values per series, including single-observation series. Duplicates do not affect the result."""
    range_columns = {
        "first_ingestion_date": F.col("ingestion_date"),
        **dict.fromkeys(["min_estimate", "max_estimate"], F.col(ESTIMATE)),
        **dict.fromkeys(["min_fingerprint", "max_fingerprint"], F.col("fingerprint")),
    }
    return merge_ranges(sightings(raw, attributes).withColumns(range_columns))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge `series_ranges` rows, which may overlap, into one row per series."""
    min_columns = ("first_ingestion_date", "min_estimate", "min_fingerprint")
    max_columns = (
        "max_estimate",
        "max_fingerprint",
        *get_stop_attribute_columns(ranges),
    )
    return ranges.groupBy(*SERIES_KEY).agg(
        *(F.min(name).alias(name) for name in min_columns),
        *(F.max(name).alias(name) for name in max_columns),
    )


def compute_drift_from_ranges(ranges: DataFrame) -> DataFrame:
    """Compute drift for ranges that cover at least two distinct rows, as determined by their fingerprints."""
    return ranges.filter("min_fingerprint < max_fingerprint").select(
        *SERIES_KEY,
        *get_stop_attribute_columns(ranges),
        "first_ingestion_date",
        minutes_between("max_estimate", "min_estimate").alias("drift_minutes"),
    )


def compute_series_drift(raw: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Compute only the first ingestion date and drift of each `drift_metrics` row, in a single aggregation."""
    return compute_drift_from_ranges(series_ranges(raw, attributes))


def compute_series_drift_with_counts(
    raw: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute only the drift and update count of each `drift_metrics` row, which avoids a sort."""
    return (
        sightings(raw, attributes)
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            _drift_minutes(),
            F.count("*").alias("update_count"),
            *(F.max(name).alias(name) for name in attributes),
        )
        .filter(F.col("update_count") >= MIN_SNAPSHOTS)
    )


def compute_dated_series_drift(raw: DataFrame) -> DataFrame:
    """Compute only the scheduled departure and drift of each `dated_drift_metrics` row, in a single aggregation."""
    timestamps_differ_sql = " OR ".join(
        f"min({name}) < max({name})" for name in OBSERVATION_ORDER
    )
    return (
        filter_complete_snapshots(raw)
        .groupBy(*SERIES_KEY, to_utc_date(SCHEDULED_DEPARTURE).alias("scheduled_date"))
        .agg(
            F.min(F.struct(*OBSERVATION_ORDER))[SCHEDULED_DEPARTURE].alias(
                "scheduled_departure"
            ),
            _drift_minutes(),
            F.expr(timestamps_differ_sql).alias("seen_twice"),
        )
        .filter("seen_twice")
        .drop("seen_twice")
    )


def _drift_minutes() -> Column:
    return minutes_between(F.max(ESTIMATE), F.min(ESTIMATE)).alias("drift_minutes")


def _finalize_spans(spans: DataFrame, min_snapshots: int) -> DataFrame:
    return spans.filter(F.col("update_count") >= min_snapshots).withColumns(
        span_measure_columns()
    )


def _carried(df: DataFrame) -> dict[str, str]:
    return {
        "first_ingestion_date": "min",
        **dict.fromkeys(
            ["last_ingestion_date", *get_stop_attribute_columns(df)], "max"
        ),
    }


def _metric_key() -> Column:
    key_parts = F.array(F.col("first_ingestion_date").cast("string"), *SERIES_KEY)
    return F.sha2(F.array_join(key_parts, "||", null_replacement=""), 256)
