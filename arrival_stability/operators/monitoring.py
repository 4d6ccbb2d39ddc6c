"""Feed and ingestion monitoring: coverage, freshness, reconciliation and schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions import json_values as json
from arrival_stability.functions.clock import (
    exact_minutes_between,
    minutes_between,
    seconds_between,
    to_utc_date,
)
from arrival_stability.operators.documents import with_parsed_document
from arrival_stability.operators.quantiles import nearest_rank, find_values_at_ranks
from arrival_stability.operators.ranking import nulls_last, with_global_rank, top
from arrival_stability.operators.series import filter_complete_snapshots
from arrival_stability.operators.stops import clean_configured_stop_ids
from arrival_stability.operators.timeline import with_previous_value
from arrival_stability.session import materialize
from arrival_stability.tables import (
    AUDIT_COLUMNS,
    ESTIMATE,
    FETCHED_AT,
    SCHEDULED_DEPARTURE,
    SUCCESS,
)

PREVIEW_ROWS = 25
LATE_ROW_MINUTES = 60
STALE_MINUTES = 30
VANISHED_LEAD_MINUTES = 10
POLL_GAP_MINUTES = 5

# In the audit table this column holds the run time, not the fetch time.
_RUN_TIME_COL = "ingestion_timestamp"


def summarize_feed_coverage(raw: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the combinations of polled stop, stop and route with the highest row counts."""
    key = ("source_stop_id", "stop_id", "stop_name", "route_short_name")
    coverage = raw.groupBy(*key).agg(
        F.count("*").alias("row_count"),
        F.min(FETCHED_AT).alias("first_seen_at"),
        F.max(FETCHED_AT).alias("last_seen_at"),
    )
    return top(coverage, [F.desc("row_count"), *nulls_last(*key)], limit)


def recent_audit(audit: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the most recent audit rows."""
    display_cols = ("source_stop_id", "status", "rows_extracted", "error_message")
    return top(
        audit.select(*display_cols, _RUN_TIME_COL),
        [F.desc(_RUN_TIME_COL), *nulls_last(*display_cols)],
        limit,
    )


def get_latest_run_id(audit: DataFrame) -> str | None:
    """Return the run ID of the latest audit row, or None if the table is empty."""
    return audit.agg(F.max(F.struct(_RUN_TIME_COL, "run_id"))["run_id"]).first()[0]


def preview_run(raw: DataFrame, run_id: str | None) -> DataFrame:
    """Return all raw rows written by a run, ordered by polled stop and estimate."""
    sort_cols = [
        "source_stop_id",
        ESTIMATE,
        FETCHED_AT,
        "stop_id",
        "trip_id",
        "route_short_name",
    ]
    return with_global_rank(
        raw.filter(F.col("run_id") == run_id).select("run_id", *sort_cols), sort_cols
    )


def preview_run_audit(audit: DataFrame, run_id: str | None) -> DataFrame:
    """Return all audit rows for a run, ordered by polled stop."""
    run_audit = audit.filter(F.col("run_id") == run_id).select(*AUDIT_COLUMNS)
    return with_global_rank(
        run_audit, ["source_stop_id", *run_audit.drop("source_stop_id").columns]
    )


def reconcile_audit(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Compare audited and raw row counts per run and polled stop to detect partial writes."""
    key = ("run_id", "source_stop_id")
    audited_rows = F.when(_is_success(), F.col("rows_extracted")).alias("audited_rows")
    combined = _union_all(
        audit.select(*key, F.lit(1).alias("audit_rows"), audited_rows),
        raw.select(*key, F.lit(1).alias("raw_rows")),
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.drop(*key).columns
    ]
    verdict = (
        F.when(F.col("audit_rows") == 0, "no_audit")
        .when(F.col("raw_rows") < F.col("audited_rows"), "raw_short")
        .when(F.col("raw_rows") > F.col("audited_rows"), "raw_extra")
        .otherwise("ok")
    )
    return combined.groupBy(*key).agg(*totals).withColumn("verdict", verdict)


def summarize_ingestion_by_stop(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Return file counts and raw table statistics for each audited stop."""
    audit_stats = audit.groupBy("source_stop_id").agg(
        F.count("*").alias("files"),
        F.count_if(~_is_success()).alias("failed_files"),
        F.sum("rows_extracted").alias("audited_rows"),
    )
    raw_stats = raw.groupBy("source_stop_id").agg(
        F.count("*").alias("raw_rows"),
        F.count("stop_name").alias("named_rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.min(FETCHED_AT).alias("first_fetched_at"),
        F.max(FETCHED_AT).alias("last_fetched_at"),
    )
    return audit_stats.join(raw_stats, "source_stop_id", "left").fillna(0)


def summarize_ingestion_runs(
    audit: DataFrame, raw: DataFrame, late_minutes: int = LATE_ROW_MINUTES
) -> DataFrame:
    """Return the volume, file failure rate and ingestion lag of each audited run."""
    runs = audit.groupBy("run_id").agg(
        F.min(_RUN_TIME_COL).alias("run_time"),
        F.count("*").alias("files"),
        F.count_distinct("source_stop_id").alias("polled_stops"),
        F.count_if(~_is_success()).alias("failed_files"),
        F.count_if(_is_success() & (F.col("rows_extracted") == 0)).alias("empty_files"),
        (F.count_if(~_is_success()) / F.count("*")).alias("failure_share"),
    )
    polls = raw.groupBy("run_id", FETCHED_AT).agg(F.count("*").alias("poll_rows"))
    lag = exact_minutes_between("run_time", FETCHED_AT)
    row_count = F.coalesce("poll_rows", F.lit(0))
    return (
        runs.join(polls, "run_id", "left")
        .groupBy(*runs.columns)
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum(F.when(lag > late_minutes, row_count).otherwise(0)).alias(
                "late_rows"
            ),
            F.max(lag).alias("max_lag_minutes"),
        )
    )


def compute_storage_lag(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute daily fetch-to-commit lag percentiles, which indicate when a day's data can be considered complete.

    A run's commit time is its first commit log entry. Rows from runs with no entry are counted but have no lag.
    """
    commit_times = commits.groupBy("run_id").agg(F.min("stored_at").alias("stored_at"))
    lag_counts = materialize(
        raw.groupBy("ingestion_date", "run_id", FETCHED_AT)
        .agg(F.count("*").alias("frequency"))
        .join(commit_times, "run_id", "left")
        .select(
            "ingestion_date",
            "frequency",
            seconds_between("stored_at", FETCHED_AT).alias("value"),
        )
    )
    ranks = {"p50": nearest_rank(50), "p99": nearest_rank(99), "max": nearest_rank(100)}
    lag_percentiles = find_values_at_ranks(
        lag_counts.dropna(subset="value"), ["ingestion_date"], ranks
    )
    totals = lag_counts.groupBy("ingestion_date").agg(
        F.sum("frequency").alias("raw_rows")
    )
    return totals.join(lag_percentiles, "ingestion_date", "left").selectExpr(
        "ingestion_date",
        "raw_rows",
        "raw_rows - coalesce(size, 0) AS unlogged_rows",
        *(f"{name} / 60 AS {name}_lag_minutes" for name in ranks),
    )


def compute_stop_feed_freshness(
    raw: DataFrame,
    audit: DataFrame,
    configured_stops: DataFrame,
    stale_minutes: int = STALE_MINUTES,
) -> DataFrame:
    """Compute the freshness of each polled or configured stop relative to the latest fetch, not the wall clock."""
    stop_col = "source_stop_id"
    stop_activity = _union_all(
        raw.select(stop_col, FETCHED_AT),
        audit.select(
            stop_col, F.when(_is_success(), F.col(_RUN_TIME_COL)).alias("succeeded_at")
        ),
        clean_configured_stop_ids(configured_stops).select(
            F.col("stop_id").alias(stop_col), F.lit(True).alias("configured")
        ),
    )
    stops = stop_activity.groupBy(stop_col).agg(
        (F.count("configured") > 0).alias("is_configured"),
        F.max(FETCHED_AT).alias("last_fetched_at"),
        F.max("succeeded_at").alias("last_success_at"),
    )
    age = F.col("age_minutes")
    return stops.withColumn(
        "age_minutes",
        minutes_between(raw.agg(F.max(FETCHED_AT)).scalar(), "last_fetched_at"),
    ).withColumn(
        "state",
        F.when(age.isNull(), "never_seen")
        .when(age > stale_minutes, "stale")
        .otherwise("fresh"),
    )


def profile_feed_schema(raw: DataFrame) -> DataFrame:
    """Profile the top-level keys and value types in the departure JSON, with each one's share of rows per day."""
    date_col = "ingestion_date"
    json_objects = with_parsed_document(
        raw.select(date_col, "raw_departure_json"), "raw_departure_json"
    ).filter(json.is_object("document"))
    fields = json_objects.select(
        date_col,
        F.posexplode_outer(json.entries("document")).alias(
            "place", "field_name", "value"
        ),
    )
    value_kind = F.when(json.is_empty_string("value"), "empty").otherwise(
        json.json_type("value")
    )

    # Each source row explodes to exactly one row at position 0 (null if empty), so it can be counted in the same pass.
    field_counts = materialize(
        fields.groupBy(date_col, "field_name", value_kind.alias("value_kind")).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("opened_rows"),
        )
    )
    daily_totals = field_counts.groupBy(date_col).agg(
        F.sum("opened_rows").alias("day_rows")
    )
    return (
        field_counts.filter("field_name IS NOT NULL")
        .join(daily_totals, date_col)
        .selectExpr(
            date_col,
            "field_name",
            "value_kind",
            "row_count",
            "row_count / day_rows AS row_share",
        )
    )


def find_vanished_departures(
    raw: DataFrame,
    lead_minutes: int = VANISHED_LEAD_MINUTES,
    poll_gap_minutes: int = POLL_GAP_MINUTES,
) -> DataFrame:
    """Find departures last seen over `lead_minutes` before their estimate, despite a prompt next poll of the stop."""
    key = ["source_stop_id", "stop_id", "trip_id", "scheduled_date"]
    last_observations = (
        filter_complete_snapshots(raw)
        .withColumn("scheduled_date", to_utc_date(SCHEDULED_DEPARTURE))
        .groupBy(*key, FETCHED_AT)
        .agg(F.max(ESTIMATE).alias(ESTIMATE))
        .groupBy(*key)
        .agg(
            F.count("*").alias("sightings"),
            F.max(FETCHED_AT).alias("last_seen_at"),
            F.max_by(ESTIMATE, FETCHED_AT).alias("last_estimate"),
        )
        .withColumn("minutes_left", minutes_between("last_estimate", "last_seen_at"))
        .filter(F.col("minutes_left") > lead_minutes)
    )
    polls = materialize(
        raw.select("source_stop_id", F.col(FETCHED_AT).alias("next_poll_at")).distinct()
    )
    poll_pairs = with_previous_value(
        polls, ["source_stop_id"], "next_poll_at", F.col("next_poll_at"), "last_seen_at"
    )
    pairs_within_gap = poll_pairs.filter(
        exact_minutes_between("next_poll_at", "last_seen_at") <= poll_gap_minutes
    )
    return last_observations.join(
        pairs_within_gap, ["source_stop_id", "last_seen_at"]
    ).select(*last_observations.columns, "next_poll_at")


def _is_success() -> Column:
    return F.col("status").eqNullSafe(SUCCESS)


def _union_all(*dfs: DataFrame) -> DataFrame:
    """Union by name. Grouping a union takes one shuffle, whereas outer-joining aggregates would take several."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
