"""Streaming job that finalizes each departure's metrics once it no longer appears in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.functions.clock import (
    exact_minutes_between,
    add_minutes,
    to_utc_date,
)
from arrival_stability.operators.joins import broadcast_if_small, null_safe_join
from arrival_stability.operators.series import (
    DATED_SERIES_KEY,
    MEASURE_COLUMNS,
    filter_complete_snapshots,
    compute_series_measures,
)
from arrival_stability.operators.spans import OBSERVATION_ORDER
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import FETCHED_AT, SCHEDULED_DEPARTURE

OPEN_SIGHTINGS = "open_sightings"
FINISHED_SERIES = "finished_series"
LATE_SIGHTINGS = "late_sightings"
LATEST_POLLS = "latest_polls"

IDLE_MINUTES = 30
WATERMARK_MIN_POLLS = 5
# Maximum lag of a stop's watermark behind the global watermark, so that an inactive stop's series still close.
SILENT_STOP_MINUTES = 360

_PARTITION_COLUMN = "scheduled_date"
_STOP_COLUMN = "source_stop_id"
_SIGHTING_KEY = (*DATED_SERIES_KEY, *OBSERVATION_ORDER)


def stream_finished_series(
    raw: DataFrame,
    warehouse: Warehouse,
    schedule: StreamConfig,
    idle_minutes: int = IDLE_MINUTES,
    witness_polls: int = WATERMARK_MIN_POLLS,
) -> StreamingQuery:
    """Close each series once its stop has had `witness_polls` polls more than `idle_minutes` after the series ended.

    A series ends at the first observation not followed by another within `idle_minutes`. Neither rule depends on
    batch boundaries, so in-order data closes the same series however it is batched, and a few future-dated rows
    cannot close anything. An inactive stop's series close once `witness_polls` other stops are hours ahead of it.
    Series are keyed by scheduled date, and observations are deduplicated across runs.

    A closed series is written once, even if it has a single observation, and is never updated. Its observations are
    evicted, so the state holds only trips currently in the feed. Observations timestamped after the series ended,
    or arriving after it closed, are quarantined.
    """

    def close_series(batch_df: DataFrame, batch_id: int) -> None:
        watermarks = _advance_watermarks(
            warehouse, batch_df.select(_STOP_COLUMN, FETCHED_AT), witness_polls
        )
        state_table = DailyTable.open(
            warehouse, OPEN_SIGHTINGS, _PARTITION_COLUMN, batch_df.schema
        )
        observations = materialize(
            filter_complete_snapshots(batch_df)
            .unionByName(state_table.read())
            .distinct()
        )
        days = collect_distinct_days(observations, _PARTITION_COLUMN)

        finished_series = _find_finished_series(observations, watermarks, idle_minutes)
        newly_closed = materialize(
            finished_series.withColumn("closed_in_batch", F.lit(batch_id).cast("long"))
        )
        finished_table = DailyTable.open(
            warehouse, FINISHED_SERIES, _PARTITION_COLUMN, newly_closed.schema
        )
        finished_table.insert_missing(newly_closed, DATED_SERIES_KEY)

        closed_series = finished_table.read(days).select(
            *DATED_SERIES_KEY, "last_ingestion_timestamp", "closed_in_batch"
        )
        is_late = (F.col("closed_in_batch") < batch_id) | (
            F.col(FETCHED_AT) > F.col("last_ingestion_timestamp")
        )
        is_open = F.isnull("closed_in_batch")
        open_or_late_df = materialize(
            null_safe_join(
                observations, closed_series, DATED_SERIES_KEY, "left"
            ).filter(is_open | is_late)
        )
        late_df = materialize(
            open_or_late_df.filter(is_late).select(*_SIGHTING_KEY).distinct()
        )
        DailyTable.open(
            warehouse, LATE_SIGHTINGS, _PARTITION_COLUMN, late_df.schema
        ).insert_missing(late_df, _SIGHTING_KEY)

        # Evict observations from the state last, once each has been persisted elsewhere.
        state_table.replace_days(
            open_or_late_df.filter(is_open).select(*observations.columns), days
        )

    return schedule.start(
        raw.withColumn(_PARTITION_COLUMN, to_utc_date(SCHEDULED_DEPARTURE)).select(
            _STOP_COLUMN, *_SIGHTING_KEY
        ),
        close_series,
    )


def build_finished_series_report(warehouse: Warehouse) -> DataFrame:
    """Return the closed series, each with its count of quarantined observations in `late_sightings`."""
    late_counts = (
        warehouse.read(LATE_SIGHTINGS)
        .groupBy(*DATED_SERIES_KEY)
        .agg(F.count("*").alias("late_sightings"))
    )
    return (
        null_safe_join(
            warehouse.read(FINISHED_SERIES), late_counts, DATED_SERIES_KEY, "left"
        )
        .fillna({"late_sightings": 0})
        .select(*DATED_SERIES_KEY, *MEASURE_COLUMNS, "closed_at", "late_sightings")
    )


def _advance_watermarks(
    warehouse: Warehouse, polls: DataFrame, min_polls: int
) -> DataFrame:
    """Persist each stop's latest polls, and return its watermark in the `clock` column.

    The watermark is the latest time reached by `min_polls` of the stop's polls, but never more than
    `SILENT_STOP_MINUTES` behind the global watermark, which is the latest time reached by `min_polls` stop watermarks.
    """
    if warehouse.exists(LATEST_POLLS):
        polls = polls.union(warehouse.read(LATEST_POLLS).select(*polls.columns))
    recency_rank = F.row_number().over(
        Window.partitionBy(_STOP_COLUMN).orderBy(F.desc(FETCHED_AT))
    )
    latest_polls = (
        polls.distinct()
        .withColumn("recency", recency_rank)
        .filter(F.col("recency") <= min_polls)
    )
    stored_polls = warehouse.replace(LATEST_POLLS, latest_polls)
    stop_watermarks = stored_polls.groupBy(_STOP_COLUMN).agg(
        F.max(F.when(F.col("recency") == min_polls, F.col(FETCHED_AT))).alias("clock")
    )
    top_watermarks = stop_watermarks.dropna().orderBy(F.desc("clock")).limit(min_polls)
    global_watermark = top_watermarks.agg(
        F.when(F.count("*") == min_polls, F.min("clock"))
    ).scalar()
    return stop_watermarks.withColumn(
        "clock",
        F.greatest("clock", add_minutes(global_watermark, -SILENT_STOP_MINUTES)),
    )


def _find_finished_series(
    observations: DataFrame, watermarks: DataFrame, idle_minutes: int
) -> DataFrame:
    """Return the measures and expiry time of each series whose idle timeout the watermark has passed.

    Observations are grouped into time buckets of `idle_minutes`. A longer gap cannot fall within one bucket, so only
    the first and last observation of each bucket are compared.
    """
    key = DATED_SERIES_KEY
    bucket_start = F.unix_micros(FETCHED_AT) - F.pmod(
        F.unix_micros(FETCHED_AT), F.lit(max(int(idle_minutes * 60_000_000), 1))
    )
    buckets = (
        observations.join(broadcast_if_small(watermarks), _STOP_COLUMN, "left")
        .groupBy(*key, bucket_start.alias("period"))
        .agg(
            F.min(FETCHED_AT).alias("first"),
            F.max(FETCHED_AT).alias("last"),
            F.max("clock").alias("clock"),
        )
    )
    gap_start = F.when(
        exact_minutes_between("first", "previous") > idle_minutes, F.col("previous")
    )
    series_ends = (
        buckets.withColumn(
            "previous", F.lag("last").over(Window.partitionBy(*key).orderBy("first"))
        )
        .groupBy(*key)
        .agg(
            F.coalesce(F.min(gap_start), F.max("last")).alias("end"),
            F.max("clock").alias("clock"),
        )
        .filter(exact_minutes_between("clock", "end") > idle_minutes)
    )
    included_df = (
        null_safe_join(observations, series_ends, key)
        .filter(F.col(FETCHED_AT) <= F.col("end"))
        .select(*_SIGHTING_KEY)
    )
    measures = compute_series_measures(
        included_df.withColumn("weight", F.lit(1)),
        observations,
        key,
        min_snapshots=1,
        distinct=True,
    )
    return measures.select(
        *key,
        *MEASURE_COLUMNS,
        add_minutes("last_ingestion_timestamp", idle_minutes).alias("closed_at"),
    )
