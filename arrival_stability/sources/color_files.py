"""Read and write versioned color files. Each holds one JSON array, and the path may be a folder or a single file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.functions.text import strip_whitespace
from arrival_stability.session import appending, materialize, create_small_df
from arrival_stability.sources.files import SharedPath


def read_color_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's `content`, with its modification time as `version_no`. A missing path returns no rows."""
    if not SharedPath(spark, path).exists():
        return create_small_df(spark, [], "version_no long, content string")
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        F.unix_micros("modificationTime").alias("version_no"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def add_color_file(content_df: DataFrame, folder: str) -> None:
    """Write `content_df` as a new version, unless it is empty or its `content` matches the latest version."""
    latest_df = (
        read_color_files(content_df.sparkSession, folder)
        .orderBy(F.desc("version_no"))
        .limit(1)
    )
    changed_df = materialize(
        content_df.subtract(latest_df.select(strip_whitespace("content")))
    )
    if not changed_df.isEmpty():
        with appending(changed_df.coalesce(1)) as writer:
            writer.text(folder)
