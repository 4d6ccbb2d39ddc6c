"""Replay historical data through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.operators.joins import broadcast_if_small
from arrival_stability.session import new_scratch_path
from arrival_stability.sources.files import SharedPath
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import FETCHED_AT

NUM_REPLAY_BATCHES = 2

RawStreamJob = Callable[[DataFrame, Warehouse, StreamConfig], StreamingQuery]


def replay_raw(
    raw: DataFrame,
    job: RawStreamJob,
    warehouse: Warehouse,
    deliveries: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay all raw rows through a job by ingestion run, so a late file arrives with the run that ingested it."""
    run_times = broadcast_if_small(
        raw.groupBy("run_id").agg(F.max(FETCHED_AT).alias("arrived_at"))
    )

    def start_query(input_path: str, schedule: StreamConfig) -> StreamingQuery:
        stream_df = raw.sparkSession.readStream.schema(raw.schema).parquet(
            input_path, recursiveFileLookup=True
        )
        return job(stream_df, warehouse, schedule)

    _replay_in_batches(
        raw.join(run_times, "run_id"), "arrived_at", start_query, deliveries
    )


def replay_files(
    files: DataFrame,
    job: Callable[[LandingFolder, StreamConfig], StreamingQuery],
    deliveries: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay all landed files through a job, oldest first."""
    _replay_in_batches(
        files,
        "modified_at",
        lambda input_path, schedule: job(
            LandingFolder(input_path, packed=True), schedule
        ),
        deliveries,
    )


def _replay_in_batches(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[str, StreamConfig], StreamingQuery],
    num_batches: int,
) -> None:
    """Split rows by arrival time into roughly equal batches, and restart the stream from its checkpoint for each."""
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    quantiles = [
        batch_number / num_batches for batch_number in range(1, num_batches + 1)
    ]
    upper_bounds = (
        df.agg(F.percentile_approx(F.unix_seconds(arrival_column), quantiles)).first()[
            0
        ]
        or []
    )
    assigned_batch = sum(
        (
            (F.unix_seconds(arrival_column) > bound).cast("int")
            for bound in upper_bounds
        ),
        F.lit(0),
    )
    df.withColumn("delivery", assigned_batch).write.parquet(
        f"{replay_dir}/waiting", partitionBy="delivery"
    )

    SharedPath(spark, f"{replay_dir}/inbox").make_folder()
    for batch_number in range(num_batches):
        staged_path = SharedPath(spark, f"{replay_dir}/waiting/delivery={batch_number}")
        input_path = f"{replay_dir}/inbox/{batch_number}"
        if staged_path.exists():
            staged_path.move_to(input_path)
        else:
            df.limit(0).write.parquet(input_path)
        start_query(
            f"{replay_dir}/inbox", StreamConfig(f"{replay_dir}/checkpoint")
        ).awaitTermination()
