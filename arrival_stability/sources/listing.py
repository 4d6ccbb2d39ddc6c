"""Distributed listing and reading of plain files on executors.

Spark's built-in file readers list files on the driver, and skip empty files and names that start with `_` or `.`.
A landing directory has too many files to list on the driver, and none of them may be skipped.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 8 << 20

_ENTRY_SCHEMA = "file_path string, modified_at timestamp"
_ENTRY_FIELDS = {"file_path": pa.string(), "modified_at": pa.timestamp("us", "UTC")}


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def list_files(spark: SparkSession, root_uri: str, entry_filter: Column) -> DataFrame:
    """Return each file's root-relative `file_path` and `modified_at`. Each top-level directory is listed by one task.

    `entry_filter` selects top-level entries by `file_path`, which ends in a slash for directories.
    """

    def list_root(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _list_folder_entries(root_uri, "")

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.cast(pa.schema(_ENTRY_FIELDS))
            yield from (
                _list_folder_entries(root_uri, path)
                for path in batch["file_path"].to_pylist()
                if path.endswith("/")
            )

    root_entries = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_root, _ENTRY_SCHEMA)
        .filter(entry_filter)
    )
    return (
        _repartition_entries(root_entries)
        .mapInArrow(list_folders, _ENTRY_SCHEMA)
        .filter(~F.col("file_path").endswith("/"))
    )


def read_files(listing: DataFrame, root_uri: str) -> DataFrame:
    """Read only the listed files into a text `content` column, which is null if a file no longer exists."""
    files = _repartition_entries(listing.select("file_path", "modified_at"))
    contents = files.mapInArrow(
        partial(_read, root_uri), f"{_ENTRY_SCHEMA}, content binary"
    )
    return contents.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition by path with an explicit count, or Spark would coalesce these small but I/O-heavy partitions."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _list_folder_entries(root_uri: str, folder: str) -> pa.RecordBatch:
    filesystem, root = resolve_uri(root_uri)
    prefix = root.rstrip("/") + "/"
    file_infos = filesystem.get_file_info(
        FileSelector(prefix + folder, allow_not_found=True, recursive=bool(folder))
    )
    paths = [
        entry.path[len(prefix) :] + ("" if entry.is_file else "/")
        for entry in file_infos
    ]
    return pa.record_batch(
        [paths, [entry.mtime for entry in file_infos]], pa.schema(_ENTRY_FIELDS)
    )


def _read(root_uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_uri(root_uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_processed, path in enumerate(batch["file_path"].to_pylist(), start=1):
            try:
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    contents.append(file.readall())
                buffered_bytes += len(contents[-1])
            except FileNotFoundError:
                contents.append(None)
            if buffered_bytes >= BATCH_BYTES or num_processed == len(batch):
                yield batch[
                    num_processed - len(contents) : num_processed
                ].append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
