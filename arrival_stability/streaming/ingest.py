"""Streaming ingestion of envelope files from the landing directory."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.operators.departures import IngestionRun
from arrival_stability.plans.ingest import open_ledger, write_run
from arrival_stability.plans.ledger import FileLedger, RunHandler
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.lease import sole_run
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.runner import StreamConfig

# How long a micro-batch waits for a running refresh to release the namespace lease.
LEASE_WAIT_SECONDS = 3_600


def stream_ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    schedule: StreamConfig,
    *,
    overrides: DataFrame | None = None,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each landed file exactly once to the raw and audit tables.

    Each micro-batch is a separate ingestion run. It holds the namespace lease and claims its files in the ledger
    shared with batch ingestion, so the two modes can alternate and either can resume the other's incomplete run.
    """
    return start_file_stream(
        open_ledger(warehouse, landing),
        schedule,
        lambda files, run: write_run(warehouse, files, run, landing.origin, overrides),
        run_time,
        files_per_batch,
        guard=lambda: sole_run(warehouse, patience_seconds=LEASE_WAIT_SECONDS),
    )


def start_file_stream(
    ledger: FileLedger,
    schedule: StreamConfig,
    handler: RunHandler,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
    guard: Callable[[], AbstractContextManager] = nullcontext,
) -> StreamingQuery:
    """Pass newly landed files to `handler`, in runs of at most `files_per_batch` plain files or packs.

    Packs are discovered by Spark's file source. That source would skip some plain files, so for those the stream
    acts only as a timer, and each micro-batch lists the directory itself.
    """
    spark = ledger.claims.warehouse.spark
    landing = ledger.landing

    def process_run(listing: DataFrame | None, limit: int | None) -> bool:
        with guard():
            return ledger.take(
                IngestionRun(time=run_time) if run_time else IngestionRun(),
                handler,
                listing,
                limit,
            )

    def process_listed_files(listing: DataFrame, _: int) -> None:
        process_run(listing, None)

    def process_pending_files(*_: object) -> None:
        while process_run(None, files_per_batch):
            pass

    if landing.packed:
        return schedule.start(
            landing.listing_stream(spark, files_per_batch), process_listed_files
        )
    return schedule.start_clock(spark, process_pending_files)
