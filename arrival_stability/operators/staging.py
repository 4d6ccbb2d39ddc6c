"""Staging models and the per-observation ETA update model.

The models are written in Spark SQL because they are also published as catalog views, which are stored
as SQL text. Each statement reads from a single relation, `{source}`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrival_stability.functions.text import fingerprint_sql
from arrival_stability.operators.timeline import (
    SAMPLE_INTERVAL,
    SLICE_SECONDS,
    skewed_slice_splits_sql,
    split_index_sql,
)
from arrival_stability.tables import RAW_COLUMNS, STOP_ATTRIBUTES


def _utc_timestamp_sql(time_col: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({time_col}), TIMESTAMP_NTZ '1970-01-01')"


def _minutes_between_sql(end_col: str, start_col: str) -> str:
    return f"(unix_seconds({end_col}) - unix_seconds({start_col})) / 60"


def _surrogate_key_sql(*key_parts: str) -> str:
    string_casts = ", ".join(f"string({part})" for part in key_parts)
    return f"sha2(array_join(array({string_casts}), '||', ''), 256)"


_INGESTED_AT_SQL = _utc_timestamp_sql("ingestion_timestamp")
_RUN_COLUMNS_SQL = f"""
    run_id, ingestion_timestamp, coalesce(ingestion_date, date({_INGESTED_AT_SQL})) AS ingestion_date, source_stop_id
"""
_SNAPSHOT_KEY_SQL = _surrogate_key_sql(
    "run_id",
    _INGESTED_AT_SQL,
    "source_stop_id",
    "stop_id",
    "trip_id",
    _utc_timestamp_sql("estimated_departure"),
)
_AUDIT_KEY_SQL = _surrogate_key_sql(
    "run_id",
    _INGESTED_AT_SQL,
    "source_stop_id",
    "status",
    "rows_extracted",
    "error_message",
)

# Deduplicate on key, timestamps and a full-row fingerprint, as in `series.sightings`. Unlike
# DISTINCT, this lets Spark prune columns unused by the downstream query before the shuffle.
STAGED_SNAPSHOTS_SQL = f"""
SELECT {_SNAPSHOT_KEY_SQL} AS snapshot_key,
       *,
       {_minutes_between_sql("estimated_departure", "scheduled_departure")} AS estimate_offset_minutes,
       {_minutes_between_sql("estimated_departure", "ingestion_timestamp")} AS time_to_departure_minutes
FROM (
    SELECT {_RUN_COLUMNS_SQL}, stop_id,
           {", ".join(f"any_value({name}) AS {name}" for name in STOP_ATTRIBUTES)},
           trip_id, route_id, route_short_name,
           scheduleddeparture AS scheduled_departure,
           estimateddeparture AS estimated_departure,
           any_value(recordedtime) AS recorded_time,
           any_value(minutestilldeparture) AS minutes_till_departure,
           any_value(isrealtime) AS is_real_time,
           any_value(response_time) AS response_time,
           any_value(raw_departure_json) AS raw_departure_json
    FROM (SELECT *, {fingerprint_sql(RAW_COLUMNS)} AS fingerprint FROM {{source}})
    GROUP BY ingestion_timestamp, ingestion_date, source_stop_id, stop_id, trip_id, route_id,
             route_short_name, scheduleddeparture, estimateddeparture, run_id, fingerprint
)
"""

STAGED_AUDIT_SQL = f"""
SELECT {_AUDIT_KEY_SQL} AS audit_key, {_RUN_COLUMNS_SQL},
       request_url, status, http_status_code, rows_extracted, duration_seconds, error_message
FROM {{source}}
"""

STAGED_COLORS_SQL = (
    "SELECT route_short_name, route_group_name, hex_color, text_hex_color FROM {source}"
)

_UPDATE_ORDER_SQL = (
    "ingestion_timestamp, estimated_departure, scheduled_departure, run_id"
)
_SORT_KEY_SQL = f"struct({_UPDATE_ORDER_SQL})"
_IS_SAMPLED_SQL = (
    f"pmod(xxhash64(slice_hash, {_UPDATE_ORDER_SQL}), {SAMPLE_INTERVAL}) = 0"
)

# Series are split into time slices, and skewed slices into parts, as in `timeline`. The split points are used twice,
# so sampling is hash-based to keep it deterministic. It runs in a generator, which unlike a filter is not pushed
# below the staging model's shuffle, so that shuffle is shared with `slice_ends`.
ETA_UPDATES_SQL = f"""
WITH hourly AS (
    SELECT *,
           xxhash64(stop_id, trip_id, route_id, route_short_name) AS series_hash,
           struct(stop_id, trip_id, route_id, route_short_name) AS series,
           floor(unix_seconds(ingestion_timestamp) / {SLICE_SECONDS}) AS hour_no,
           xxhash64(series_hash, hour_no) AS slice_hash
    FROM {{source}}
    WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL
      AND scheduled_departure IS NOT NULL AND estimated_departure IS NOT NULL
),
sampled AS (
    SELECT slice_hash, explode(if({_IS_SAMPLED_SQL}, array({_SORT_KEY_SQL}), NULL)) AS point FROM hourly
),
crowded AS ({skewed_slice_splits_sql("sampled")}),
sliced AS (
    SELECT /*+ BROADCAST(crowded) */
           * EXCEPT (hour_no, slice_hash, cuts),
           shiftleft(hour_no, 16) + {split_index_sql(_SORT_KEY_SQL)} AS slice_no
    FROM hourly LEFT JOIN crowded USING (slice_hash)
),
within_slices AS (
    SELECT *,
           lag(estimated_departure) OVER (
               PARTITION BY series_hash, series, slice_no ORDER BY {_UPDATE_ORDER_SQL}, snapshot_key
           ) AS nearby
    FROM sliced
),
slice_ends AS (
    SELECT series_hash, series, slice_no,
           min(struct(ingestion_timestamp, estimated_departure, scheduled_departure)) AS opening,
           max(struct(ingestion_timestamp, estimated_departure)).estimated_departure AS closing
    FROM sliced
    GROUP BY series_hash, series, slice_no
),
across_slices AS (
    SELECT series_hash, series, slice_no,
           lag(closing) OVER (PARTITION BY series_hash, series ORDER BY slice_no) AS carried,
           first(opening) OVER all_slices AS series_opening,
           last(closing) OVER all_slices AS series_closing
    FROM slice_ends
    WINDOW all_slices AS (
        PARTITION BY series_hash, series ORDER BY slice_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
linked AS (
    SELECT /*+ MERGE(across_slices) */
           * EXCEPT (series_hash, series, slice_no, nearby, carried, series_opening, series_closing),
           coalesce(nearby, carried) AS previous_estimated_departure,
           series_opening.scheduled_departure AS first_scheduled_departure,
           series_opening.estimated_departure AS first_estimated_departure,
           series_closing AS last_estimated_departure
    FROM within_slices LEFT JOIN across_slices USING (series_hash, series, slice_no)
),
stepped AS (
    SELECT *, {_minutes_between_sql("estimated_departure", "previous_estimated_departure")} AS eta_delta_minutes
    FROM linked
)
SELECT *,
       if(estimated_departure < previous_estimated_departure, 1, 0) AS monotonicity_violation,
       if(eta_delta_minutes > 0, eta_delta_minutes, 0) AS forward_jump_minutes,
       if(eta_delta_minutes < 0, -eta_delta_minutes, 0) AS backward_jump_minutes
FROM stepped
"""


def stage_snapshots(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows, standardise column names, and add a surrogate key, estimate offset and lead time."""
    return raw.sparkSession.sql(STAGED_SNAPSHOTS_SQL, source=raw)


def stage_audit(audit: DataFrame) -> DataFrame:
    """Add a surrogate key to each audit row. Duplicates are kept."""
    return audit.sparkSession.sql(STAGED_AUDIT_SQL, source=audit)


def build_eta_updates(staged: DataFrame) -> DataFrame:
    """Return each complete staged row with its delta from the previous estimate and its series' first and last values."""
    return staged.sparkSession.sql(ETA_UPDATES_SQL, source=staged)
