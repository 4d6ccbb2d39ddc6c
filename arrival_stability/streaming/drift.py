"""Streaming jobs that keep drift metrics and route trust scores up to date, including late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators import series
from arrival_stability.operators.joins import (
    build_key_lookup,
    null_safe_join,
    semi_join,
)
from arrival_stability.operators.marts import filter_named_routes
from arrival_stability.operators.trends import (
    count_series_by_drift,
    compute_trust_from_counts,
)
from arrival_stability.plans.incremental import compute_metrics_update
from arrival_stability.session import materialize, small_tasks
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.day_index import DayIndex
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import DRIFT_METRICS, FETCHED_AT

_LIVE_PREFIX = "live_"

SIGHTINGS = "series_sightings"
SERIES_RANGES = "series_ranges"
ROUTE_DRIFT_COUNTS = "route_drift_counts"
LIVE_METRICS = _LIVE_PREFIX + DRIFT_METRICS
LIVE_ROUTE_TRUST = _LIVE_PREFIX + "route_trust"


def stream_drift_metrics(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the metrics of the series in each micro-batch, without the stop attributes.

    Observations are retained because a late one changes the deltas both before and after it. A retried batch
    appends its observations twice, which is harmless because exact duplicates are counted once.
    """

    def upsert_metrics(batch_df: DataFrame, _: int) -> None:
        new_observations = materialize(
            batch_df.withColumn("fetch_date", to_utc_date(FETCHED_AT))
        )
        observations_table = DailyTable.open(
            warehouse, SIGHTINGS, "fetch_date", new_observations.schema
        )
        days = collect_distinct_days(new_observations, "fetch_date")
        # A micro-batch has its own SparkSession. Its files must be small too, as a scan cannot split a row group.
        with small_tasks(new_observations.sparkSession):
            observations_table.append(new_observations, days)
        input_bytes = observations_table.size(days)
        with small_tasks(new_observations.sparkSession, input_bytes), small_tasks(
            warehouse.spark, input_bytes
        ):
            compute_metrics_update(
                warehouse,
                new_observations,
                days,
                observations_table.read(days),
                table_prefix=_LIVE_PREFIX,
            ).apply()

    return schedule.start(series.sightings(raw), upsert_metrics)


def stream_route_trust(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally maintain each route's trust score.

    A series' drift depends only on its min/max range. Each micro-batch merges its ranges with the stored ones and
    appends the result to each series' latest date partition, so it reads only recent partitions and rewrites none.
    Scores are computed from series counts per route and drift value. When a series' drift grows, it is subtracted
    from its old count and added to the new one, so it is still counted once.
    """

    def update_trust_scores(batch_df: DataFrame, batch_id: int) -> None:
        old_ranges, new_ranges = _update_series_ranges(
            warehouse, materialize(series.series_ranges(batch_df)), batch_id
        )
        old_counts, new_counts = (
            count_series_by_drift(
                series.compute_drift_from_ranges(df), series.ROUTE_KEY
            )
            for df in (old_ranges, new_ranges)
        )
        counts = _apply_count_deltas(
            warehouse,
            new_counts.union(old_counts.withColumn("frequency", -F.col("frequency"))),
            batch_id,
        )
        warehouse.replace(
            LIVE_ROUTE_TRUST, compute_trust_from_counts(counts, series.ROUTE_KEY)
        )

    return schedule.start(filter_named_routes(raw), update_trust_scores)


def _update_series_ranges(
    warehouse: Warehouse, batch_ranges: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Persist the updated ranges of the batch's series, and return their ranges before and after the batch."""
    key = series.SERIES_KEY
    metadata_columns = {
        "filed_on": F.col("first_ingestion_date"),
        "batch_id": F.lit(batch_id).cast("long"),
    }
    batch_ranges = batch_ranges.withColumns(metadata_columns)
    ranges_table = DailyTable.open(
        warehouse, SERIES_RANGES, "filed_on", batch_ranges.schema
    )
    index = DayIndex.open(ranges_table, key)
    affected_keys = build_key_lookup(batch_ranges, key)

    # A previous attempt at this batch may have indexed a series' latest partition, so read the one before it too.
    recency_rank = F.dense_rank().over(
        Window.partitionBy("key_hash").orderBy(F.desc("day"))
    )
    days = collect_distinct_days(
        index.entries(affected_keys)
        .withColumn("recency", recency_rank)
        .filter("recency <= 2"),
        "day",
    )
    previous_ranges = materialize(
        semi_join(
            ranges_table.read(days).filter(F.col("batch_id") < batch_id), affected_keys
        )
    )

    combined_ranges = batch_ranges.unionByName(previous_ranges)
    latest_metadata = combined_ranges.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in metadata_columns)
    )
    merged_ranges = materialize(
        null_safe_join(series.merge_ranges(combined_ranges), latest_metadata, key)
    )
    index.add(merged_ranges)
    ranges_table.append(merged_ranges, collect_distinct_days(merged_ranges, "filed_on"))
    return series.merge_ranges(previous_ranges), merged_ranges


def _apply_count_deltas(
    warehouse: Warehouse, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's deltas to the stored counts, unless a previous attempt already did, and return the counts."""
    if warehouse.exists(ROUTE_DRIFT_COUNTS):
        stored_counts = warehouse.read(ROUTE_DRIFT_COUNTS)
        if not stored_counts.filter(F.col("batch_id") == batch_id).isEmpty():
            return stored_counts
        deltas = deltas.unionByName(stored_counts.drop("batch_id"))
    totals = deltas.groupBy(*series.ROUTE_KEY, "value").agg(
        F.sum("frequency").alias("frequency")
    )
    return warehouse.replace(
        ROUTE_DRIFT_COUNTS,
        totals.filter("frequency > 0").withColumn("batch_id", F.lit(batch_id)),
    )
