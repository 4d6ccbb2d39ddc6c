"""Raw history maintenance: idempotent merges, compaction, backfills and coverage sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.operators import history, sketches, stops
from arrival_stability.operators.departures import (
    IngestionRun,
    validate_files,
    flatten_departures,
)
from arrival_stability.plans.ingest import open_raw_table
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse

COMPACTED_RAW = "raw_departure_snapshots_compacted"
BACKFILLED_RAW = "raw_departure_snapshots_backfilled"
COVERAGE_SKETCHES = "daily_coverage_sketches"

_PARTITION_COLUMN = "ingestion_date"


def merge_landed_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    run: IngestionRun | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Insert landed observations that are missing from the raw table and report row counts per day.

    Only the partitions of the landed rows are searched for duplicates. The merge is idempotent: rerunning
    it, or resuming after an interruption, does not insert the same rows again.
    """
    raw = open_raw_table(warehouse)
    incoming = materialize(
        flatten_departures(
            validate_files(landing.read(warehouse.spark)),
            run or IngestionRun(),
            overrides,
        )
    )
    days = collect_distinct_days(incoming, _PARTITION_COLUMN)
    new_rows = materialize(history.find_new_observations(incoming, raw.read(days)))
    counts_before = materialize(_count_rows_by_day(raw.read(), "rows_before"))
    raw.append(new_rows, days)

    dfs_by_measure = {
        "rows_offered": incoming,
        "rows_inserted": new_rows,
        "rows_after": raw.read(),
    }
    counts = reduce(
        DataFrame.union,
        (_count_rows_by_day(df, measure) for measure, df in dfs_by_measure.items()),
        counts_before,
    )
    return materialize(
        counts.groupBy(_PARTITION_COLUMN)
        .pivot("measure", ["rows_before", *dfs_by_measure])
        .sum("count")
        .fillna(0)
    )


def compact_history(raw: DataFrame, target: Warehouse) -> DataFrame:
    """Write the deduplicated history to a separate table. The source is only read, so an interruption loses no data."""
    return target.replace(
        COMPACTED_RAW, history.deduplicate_across_runs(raw), _PARTITION_COLUMN
    )


def backfill_stop_metadata(
    raw: DataFrame, detail_responses: DataFrame, target: Warehouse
) -> DataFrame:
    """Write a copy of the history with missing stop metadata backfilled, and return the metadata lookup results."""
    metadata_lookup = materialize(
        stops.find_missing_stop_metadata(raw, detail_responses)
    )
    DailyTable.rebuild(
        target,
        BACKFILLED_RAW,
        _PARTITION_COLUMN,
        stops.fill_stop_metadata(raw, metadata_lookup),
    )
    return metadata_lookup


def store_coverage_sketches(raw: DataFrame, target: Warehouse) -> DataFrame:
    """Store and return the daily sketches used by `estimate_coverage_by_day` and `estimate_coverage_between`."""
    return target.replace(COVERAGE_SKETCHES, sketches.build_daily_sketches(raw))


def _count_rows_by_day(df: DataFrame, measure: str) -> DataFrame:
    return df.groupBy(_PARTITION_COLUMN).count().withColumn("measure", F.lit(measure))
