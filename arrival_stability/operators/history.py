"""Deduplicate observations that were ingested into the raw history more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.operators.joins import anti_join
from arrival_stability.operators.ranking import first_per_group
from arrival_stability.operators.series import SERIES_KEY
from arrival_stability.tables import (
    ESTIMATE,
    FETCHED_AT,
    RAW_COLUMNS,
    SCHEDULED_DEPARTURE,
)

OBSERVATION_KEY = (
    FETCHED_AT,
    "source_stop_id",
    *SERIES_KEY,
    SCHEDULED_DEPARTURE,
    ESTIMATE,
)

# An observation key is hot if it appears at least `HOT_KEY_SAMPLE_THRESHOLD` times in a sample of this fraction of
# the rows. Any key outside the top `MAX_HOT_KEYS` accounts for less than 0.1% of the table.
SAMPLE_FRACTION = 0.01
HOT_KEY_SAMPLE_THRESHOLD = 50
MAX_HOT_KEYS = 1_024


def deduplicate_across_runs(raw: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns except `run_id`, adding counts of their `copies` and distinct `runs`.

    The rows are range-partitioned by time and sorted once, so the result can be written by day without
    another shuffle.
    """
    dedup_cols = [name for name in RAW_COLUMNS if name != "run_id"]
    range_cols = ("ingestion_date", *OBSERVATION_KEY)
    run_window = Window.partitionBy(*dict.fromkeys([*range_cols, *dedup_cols])).orderBy(
        F.asc_nulls_last("run_id")
    )
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _preaggregate_hot_keys(raw.select(*RAW_COLUMNS))
        .repartitionByRange(*range_cols)
        .withColumns(
            {
                "copy_no": F.row_number().over(run_window),
                "run_no": F.dense_rank().over(run_window),
            }
        )
        .withColumns(
            {
                "copies": F.sum("copies").over(unbounded_window),
                "runs": F.max("run_no").over(unbounded_window).cast("long"),
            }
        )
        .filter("copy_no = 1")
        .select(*RAW_COLUMNS, "copies", "runs")
    )


def _preaggregate_hot_keys(raw: DataFrame) -> DataFrame:
    """Pre-aggregate hot keys, adding the number of `copies` that each output row represents.

    A hot key would skew one range partition, so its duplicates are first combined map-side, leaving one per run.
    """
    key_hash = F.xxhash64(*OBSERVATION_KEY)
    sample_counts = (
        raw.select(key_hash.alias("observation"))
        .sample(SAMPLE_FRACTION, 0)
        .groupBy("observation")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    is_hot_key = key_hash.isin([row.observation for row in hot_keys])
    preaggregated = (
        raw.filter(is_hot_key).groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))
    )
    return (
        raw.filter(~is_hot_key)
        .withColumn("copies", F.lit(1).cast("long"))
        .unionByName(preaggregated)
    )


def find_new_observations(departures: DataFrame, raw: DataFrame) -> DataFrame:
    """Return flattened departures not yet in `raw`, keeping the first per observation key by file and position."""
    deduplicated = first_per_group(
        departures, OBSERVATION_KEY, ["file_path", "departure_no"]
    )
    return anti_join(deduplicated, raw.select(*OBSERVATION_KEY).distinct()).select(
        *RAW_COLUMNS
    )
