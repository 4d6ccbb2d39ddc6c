"""Mergeable HyperLogLog sketches for daily distinct counts of trips, stops and stop visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

_SKETCH_KEYS = {
    "trips": ("trip_id",),
    "stops": ("stop_id",),
    "stop_visits": ("stop_id", "trip_id"),
}


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build one row of sketches per day, so any date range can be counted without scanning the raw table."""

    def build_sketch(columns: tuple[str, ...]) -> Column:
        # Hash first so that empty strings are counted; a sketch over strings would ignore them.
        all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(
            F.when(all_not_null, F.xxhash64(*columns)), HLL_LG_CONFIG_K
        )

    return raw.groupBy("ingestion_date").agg(
        F.count("*").alias("snapshot_rows"),
        *(build_sketch(columns).alias(name) for name, columns in _SKETCH_KEYS.items()),
    )


def estimate_coverage_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate counts per day, plus a grand total row with a null `ingestion_date`."""
    return (
        sketches.rollup("ingestion_date")
        .agg(*_coverage_aggregates())
        .filter("snapshot_rows > 0")
    )


def estimate_coverage_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a single row of estimated counts for an inclusive date range."""
    return sketches.filter(F.col("ingestion_date").between(start_date, end_date)).agg(
        *_coverage_aggregates()
    )


def _coverage_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("snapshot_rows"), F.lit(0)).alias("snapshot_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_KEYS
        ),
    ]
