"""Spark session configuration and helpers for storing intermediate results in a shared folder."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint DataFrames in every micro-batch, so let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a column's Python call site takes several JVM calls, and these jobs build thousands of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, every generated class is compiled once per session using remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # Unlike the default encoding, this one has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark sizes tasks by compressed bytes. Observations repeat their stop and trip values, so they compress to a tenth or
# less of their in-memory size during a sort, and a default-sized task would need gigabytes of memory.
MAX_TASK_BYTES = 8 * 1024 * 1024

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_settings_lock = threading.Lock()
# Maps each active override's (session, setting name) to its (reference count, original value).
_setting_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning or the session time zone."""
    builder = SparkSession.builder.appName("arrival-stability")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="arrival-stability-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_through(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet path and read it back, giving Spark accurate size statistics.

    A checkpoint from `materialize` inherits its plan's size estimate, which every join multiplies. In a loop,
    the estimate soon grows so large that Spark stops broadcasting tiny DataFrames and can no longer compute with it.
    """
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Contexts may overlap across threads; the last to exit restores it."""
    with _settings_lock:
        ref_count, original_value = _setting_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        _setting_overrides[spark, name] = (ref_count + 1, original_value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_value = _setting_overrides.pop((spark, name))
            if ref_count > 1:
                _setting_overrides[spark, name] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily cap the target size of scan and shuffle partitions at `MAX_TASK_BYTES`.

    Shuffles start with enough partitions for `input_bytes` of files, so task size does not grow with the input.
    AQE coalesces partitions that turn out to be small. Only actions that run inside the context are affected.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(
            MAX_TASK_BYTES, parse_bytes(spark.conf.get(name, str(MAX_TASK_BYTES)))
        )
        for name in _TASK_SIZE_SETTINGS
    }
    num_partitions = int(
        spark.conf.get(
            _INITIAL_PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )
    settings[_INITIAL_PARTITIONS_SETTING] = max(
        num_partitions, math.ceil(input_bytes / MAX_TASK_BYTES)
    )
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(temporary_setting(spark, name, str(value)))
        yield


@contextmanager
def appending(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield an append-mode writer that, inside the context, does not commit leftover output from killed jobs.

    Hadoop stages the output of all jobs under the same attempt ID and commits everything it finds there,
    including the completed tasks of a killed job. To avoid this, each application gets its own attempt ID.
    """
    spark = rows.sparkSession
    with temporary_setting(
        spark,
        "mapreduce.job.application.attempt.id",
        str(spark.sparkContext.startTime % 2**31),
    ):
        yield rows.write.mode("append")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame through Arrow so that reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
