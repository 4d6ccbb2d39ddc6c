"""Check source table freshness as of a given time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import minutes_between
from arrival_stability.plans.outcome import JobResult
from arrival_stability.session import materialize
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.tables import AUDIT, RAW

WARN_AFTER_MINUTES = 60
ERROR_AFTER_MINUTES = 1_440

_LOADED_AT_COLUMN = "ingestion_timestamp"


def check_freshness(
    sources: Warehouse,
    check_times: Sequence[datetime],
    warn_after_minutes: float = WARN_AFTER_MINUTES,
    error_after_minutes: float = ERROR_AFTER_MINUTES,
) -> JobResult:
    """Report the age of the latest row in the raw and audit tables at each check time.

    An `error` status fails the job; a `warn` does not. Rows dated after a check time are counted but
    never make their table fresh. An empty table is an error.
    """
    age = minutes_between("checked_at", "last_loaded_at")
    status = F.when(F.isnull(age) | (age > error_after_minutes), "error").when(
        age > warn_after_minutes, "warn"
    )
    raw, audit = (
        _get_latest_load_times(sources.read(table_name), table_name, check_times)
        for table_name in (RAW, AUDIT)
    )
    report = materialize(
        raw.union(audit).withColumns(
            {"age_minutes": age, "status": status.otherwise("pass")}
        )
    )
    return JobResult(
        report,
        tuple(
            sorted(
                {row.table_name for row in report.filter("status = 'error'").collect()}
            )
        ),
    )


def _get_latest_load_times(
    df: DataFrame, table_name: str, check_times: Sequence[datetime]
) -> DataFrame:
    """Return the latest load time as of each check time, using a single scan of one column."""
    loaded_at = F.col(_LOADED_AT_COLUMN)
    aggregates = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check_time).alias("checked_at"),
            F.max(F.when(loaded_at <= check_time, loaded_at)).alias("last_loaded_at"),
            F.count_if(loaded_at > check_time).alias("later_rows"),
        )
        for check_time in check_times
    )
    return df.agg(F.array(*aggregates).alias("readings")).select(F.inline("readings"))
