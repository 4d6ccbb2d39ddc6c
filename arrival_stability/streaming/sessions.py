"""Streaming job that sessionizes each stop's polls into periods of continuous data delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators.live import sessionize_polls
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.day_index import DayIndex
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import FETCHED_AT

STOP_POLLS = "stop_polls"
POLLING_SESSIONS = "polling_sessions"

_STOP_COLUMN = "source_stop_id"


def stream_polling_sessions(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally maintain the session table. A late poll can extend a session or merge two.

    Each stop's sessions are recomputed from the last one that started at or before its earliest new poll;
    that session keeps its start time and preceding gap. Row counts are stored per batch ID, so that a
    retried batch is not double-counted. Sessions are partitioned by end date, and an index maps each stop
    to its partitions, so partitions before that session are pruned.
    """

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_polls = materialize(
            batch_df.groupBy(_STOP_COLUMN, FETCHED_AT)
            .agg(F.count("*").alias("snapshot_rows"))
            .withColumns(
                {
                    "batch_id": F.lit(batch_id).cast("long"),
                    "fetch_date": to_utc_date(FETCHED_AT),
                }
            )
        )
        polls_table = DailyTable.open(
            warehouse, STOP_POLLS, "fetch_date", new_polls.schema
        )
        polls_table.insert_missing(new_polls, [_STOP_COLUMN, FETCHED_AT, "batch_id"])

        sessions_table = DailyTable.open(
            warehouse, POLLING_SESSIONS, "end_date", _build_sessions(new_polls).schema
        )
        index = DayIndex.open(sessions_table, [_STOP_COLUMN])
        earliest_polls = materialize(
            new_polls.groupBy(_STOP_COLUMN).agg(F.min(FETCHED_AT).alias("earliest"))
        )
        recent_sessions = sessions_table.read(
            _get_days_to_scan(index.entries(earliest_polls))
        )
        recompute_starts = materialize(
            _find_recompute_start_times(earliest_polls, recent_sessions)
        )
        stale_sessions = materialize(
            recent_sessions.join(recompute_starts, _STOP_COLUMN).filter(
                "session_start >= since"
            )
        )

        session_date = F.explode(F.sequence(to_utc_date("session_start"), "end_date"))
        recent_polls = polls_table.read(
            collect_distinct_days(new_polls, "fetch_date")
            | collect_distinct_days(stale_sessions, session_date)
        ).join(recompute_starts, _STOP_COLUMN)
        updated_sessions = materialize(
            _build_sessions(recent_polls.filter(F.col(FETCHED_AT) >= F.col("since")))
            .join(recompute_starts, _STOP_COLUMN)
            .withColumn(
                "gap_before_minutes", F.coalesce("gap_before_minutes", "opening_gap")
            )
            .drop("since", "opening_gap")
        )
        days = collect_distinct_days(
            updated_sessions.select("end_date").union(
                stale_sessions.select("end_date")
            ),
            "end_date",
        )
        index.add(updated_sessions)
        sessions_table.replace_rows(
            stale_sessions.select(_STOP_COLUMN, "session_start"), updated_sessions, days
        )

    return schedule.start(raw.select(_STOP_COLUMN, FETCHED_AT), update_sessions)


def _get_days_to_scan(index_entries: DataFrame) -> set[date]:
    """Return each stop's partition dates on or after that of its earliest new poll, plus the last one before."""
    affected_day = F.when(F.col("day") >= to_utc_date("earliest"), F.col("day"))
    return collect_distinct_days(
        index_entries.groupBy(_STOP_COLUMN, affected_day).agg(
            F.max("day").alias("searched")
        ),
        "searched",
    )


def _find_recompute_start_times(
    earliest_polls: DataFrame, sessions: DataFrame
) -> DataFrame:
    """For each stop with new polls, return the time to recompute sessions from (`since`) and the gap before it."""
    preceding_sessions = (
        sessions.join(earliest_polls, _STOP_COLUMN)
        .filter("session_start <= earliest")
        .groupBy(_STOP_COLUMN)
        .agg(
            F.max("session_start").alias("last_start"),
            F.max_by("gap_before_minutes", "session_start").alias("opening_gap"),
        )
    )
    return earliest_polls.join(preceding_sessions, _STOP_COLUMN, "left").select(
        _STOP_COLUMN, F.coalesce("last_start", "earliest").alias("since"), "opening_gap"
    )


def _build_sessions(polls: DataFrame) -> DataFrame:
    poll_totals = polls.groupBy(_STOP_COLUMN, FETCHED_AT).agg(
        F.sum("snapshot_rows").alias("snapshot_rows")
    )
    return sessionize_polls(poll_totals).withColumn(
        "end_date", to_utc_date("session_end")
    )
