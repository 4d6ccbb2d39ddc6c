"""Configure and start streaming queries with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming query.

    If `every` is a processing-time interval such as "2 minutes", the query runs until stopped. Otherwise it
    processes all available data and terminates (`availableNow`), which suits a job scheduler.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `process_batch`, which must be idempotent."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def start_clock(
        self, spark: SparkSession, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a timer query for a job that finds its own input. It fires once per interval, or once if none is set."""
        return self.start(
            spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
            process_batch,
        )
