"""Streaming job that creates, updates and retracts alerts for jumps in estimates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.functions.clock import add_minutes, to_utc_date
from arrival_stability.operators import live
from arrival_stability.operators.joins import build_key_lookup, semi_join
from arrival_stability.operators.series import SERIES_KEY, filter_complete_snapshots
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import ESTIMATE, FETCHED_AT

POLL_ESTIMATES = "poll_estimates"
JUMP_ALERTS = "jump_alerts"


def stream_jump_alerts(
    raw: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally maintain the alert table so that it matches `detect_jump_alerts` over all rows received.

    Alerts have a bounded lookback, so a new row can only affect its series' alerts within that interval
    after it. The series' alerts on the affected days are recomputed and replace the stored ones.
    """

    def recompute_alerts(batch_df: DataFrame, _: int) -> None:
        new_estimates = materialize(
            live.get_max_estimate_per_poll(batch_df).withColumn(
                "fetch_date", to_utc_date(FETCHED_AT)
            )
        )
        affected_date = F.explode(
            F.sequence(
                "fetch_date",
                to_utc_date(add_minutes(FETCHED_AT, live.ALERT_GAP_MINUTES)),
            )
        )
        days = collect_distinct_days(new_estimates, affected_date)
        estimates_table = DailyTable.open(
            warehouse, POLL_ESTIMATES, "fetch_date", new_estimates.schema
        )
        estimates_table.append(new_estimates, days)

        affected_keys = build_key_lookup(
            new_estimates.withColumn("fetch_date", affected_date),
            [*SERIES_KEY, "fetch_date"],
        )
        lookback_estimates = estimates_table.read(
            days | {day - timedelta(days=1) for day in days}
        )
        alerts = live.detect_jump_alerts(
            semi_join(lookback_estimates, affected_keys.select(*SERIES_KEY))
        )
        updated_alerts = semi_join(
            alerts.withColumn("fetch_date", to_utc_date("fetched_at")), affected_keys
        )
        DailyTable.open(
            warehouse, JUMP_ALERTS, "fetch_date", updated_alerts.schema
        ).replace_rows(affected_keys, updated_alerts, days)

    return schedule.start(
        filter_complete_snapshots(raw).select(*SERIES_KEY, FETCHED_AT, ESTIMATE),
        recompute_alerts,
    )
