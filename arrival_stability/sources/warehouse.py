"""A namespace of Parquet tables and views in Spark's catalog.

Without a metastore the catalog is lost when the session ends, so each table's schema and partition column are also
persisted in a layout marker file in its directory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from arrival_stability.session import appending, new_scratch_path, temporary_setting
from arrival_stability.sources.files import UNLIMITED_FILE_AGE, SharedPath

FILES_PER_BATCH = 1_000
# Maximum number of date partitions that a `copy_in` task writes concurrently. Each writer buffers in task memory.
MAX_OPEN_DAYS = 32

# Successive replacements of a table alternate between two directories with these suffixes.
_BLUE_GREEN_SUFFIXES = (".a", ".b")
_LAYOUT_MARKER_PREFIX = "_layout-"


class SchemaMismatchError(ValueError):
    """Raised when incoming column names or types do not match the target table."""


class _TableLayout(NamedTuple):
    """Table metadata from a layout marker. The marker with the highest version `number` is current."""

    number: int
    folder: str
    columns: str
    day_column: str | None


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables in `namespace` (`schema` or `catalog.schema`). New tables are created under `location`."""

    spark: SparkSession
    namespace: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> Warehouse:
        """Open the namespace, creating it if needed. An existing namespace keeps its own location.

        Tables found in its directory but missing from the catalog are registered.
        """
        if not spark.catalog.databaseExists(_quote_identifier(namespace)):
            location_clause = (
                f"LOCATION {_quote_literal(SharedPath(spark, location).uri)}"
                if location
                else ""
            )
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} {location_clause}"
            )
        folder = unquote(
            spark.catalog.getDatabase(_quote_identifier(namespace)).locationUri
        )
        warehouse = cls(spark, namespace, folder.rstrip("/"))
        warehouse._attach_stored_tables()
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty namespace in the shared scratch directory."""
        return cls.open(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        return _quote_identifier(f"{self.namespace}.{name}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table, so that changes made by other sessions are visible."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an append-only table: existing files first, oldest to newest, then files as they are added."""
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return reader.option(
            "maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH
        ).table(self.qualified(name))

    def location_of(self, name: str) -> str:
        return self._details(name)["location"]

    def is_laid_out_by(self, name: str, partition_column: str) -> bool:
        """Return whether the table exists and is partitioned by `partition_column` only."""
        return self.exists(name) and self._details(name).get("partition_columns") == [
            partition_column
        ]

    def attach(self, name: str, path: str) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        table_path = SharedPath(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION {_quote_literal(table_path.uri)}"
        )
        if any("=" in child for child in table_path.children()):
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def ensure(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists(name):
            self._enter(
                name,
                self._note_layout(
                    name, f"{self.location}/{name}", schema, partition_column
                ),
            )

    def add_missing_columns(self, name: str, fields: Iterable[StructField]) -> None:
        """Add missing columns to the schema without rewriting files. Existing rows read null in the new columns."""
        table_df = self.read(name)
        missing_fields = [
            field
            for field in fields
            if field.name.lower() not in _types_by_name(table_df)
        ]
        if missing_fields:
            details = self._details(name)
            (partition_column,) = details.get("partition_columns") or [None]
            if details["location"].startswith(f"{self.location}/"):
                self._note_layout(
                    name,
                    details["location"],
                    [*table_df.schema, *missing_fields],
                    partition_column,
                )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({_format_column_ddl(missing_fields)})"
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Raises `SchemaMismatchError` if names or types differ."""
        with appending(self.conforming(name, df)) as writer:
            writer.insertInto(self.qualified(name))

    def conforming(self, name: str, df: DataFrame) -> DataFrame:
        """Validate column names and types against the table, and return `df` in the table's column order."""
        expected = _types_by_name(self.spark.table(self.qualified(name)))
        actual = _types_by_name(df)
        if expected != actual:
            mismatched_columns = sorted(
                column
                for column in expected | actual
                if expected.get(column) != actual.get(column)
            )
            raise SchemaMismatchError(
                f"{self.namespace}.{name} and the new rows differ in: {', '.join(mismatched_columns)}"
            )
        return df.select(*expected)

    def replace(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> DataFrame:
        """Replace a table's data and schema, and return the stored rows.

        The data is written once, to the inactive blue/green directory, and only then is the table pointed there.
        A failed or interrupted write therefore leaves the table unchanged, and readers of the old data are unaffected.
        """
        active_location = self.location_of(name) if self.exists(name) else ""
        folder = f"{self.location}/{name}{_BLUE_GREEN_SUFFIXES[active_location.endswith(_BLUE_GREEN_SUFFIXES[0])]}"
        df.write.option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", partition_column, "zstd"
        )
        self._enter(name, self._note_layout(name, folder, df.schema, partition_column))
        return self.read(name).select(*df.columns)

    def copy_in(self, name: str, df: DataFrame, partition_column: str) -> DataFrame:
        """Like `replace`, but for data that is not sorted by the partition column.

        By default Spark sorts each task's rows before writing, which spills to disk. With concurrent writers, a task
        opens one file per date partition and sorts only the rows that remain once `MAX_OPEN_DAYS` files are open.
        """
        with temporary_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_DAYS)
        ):
            return self.replace(name, df, partition_column)

    def publish_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _details(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
            ).collect()[0][0]
        )

    def _notes(self, name: str) -> list[tuple[int, str]]:
        """Return the version and directory of each of the table's layout markers, newest first."""
        markers = (
            (int(marker.removeprefix(_LAYOUT_MARKER_PREFIX)), folder)
            for folder in (
                f"{self.location}/{name}{suffix}"
                for suffix in ("", *_BLUE_GREEN_SUFFIXES)
            )
            for marker in SharedPath(self.spark, folder).matches(_LAYOUT_MARKER_PREFIX)
        )
        return sorted(markers, reverse=True)

    def _note_layout(
        self,
        name: str,
        folder: str,
        fields: Iterable[StructField],
        partition_column: str | None,
    ) -> _TableLayout:
        version = max(self._notes(name), default=[0])[0] + 1
        layout = _TableLayout(
            version, folder, _format_column_ddl(fields), partition_column
        )
        SharedPath(self.spark, f"{folder}/{_LAYOUT_MARKER_PREFIX}{version}").write_text(
            json.dumps(layout[2:])
        )
        return layout

    def _noted_layout(self, name: str) -> _TableLayout | None:
        """Return the current layout, skipping empty markers left by interrupted writes."""
        for version, folder in self._notes(name):
            if text := SharedPath(
                self.spark, f"{folder}/{_LAYOUT_MARKER_PREFIX}{version}"
            ).read_text():
                return _TableLayout(version, folder, *json.loads(text))
        return None

    def _enter(self, name: str, layout: _TableLayout) -> None:
        """Register the table at the layout's directory. Atomic for an unpartitioned table with an unchanged schema."""
        table = self.qualified(name)
        location_clause = f"LOCATION {_quote_literal(layout.folder)}"
        if self.exists(name):
            is_partitioned = layout.day_column or self._details(name).get(
                "partition_columns"
            )
            if (
                not is_partitioned
                and _format_column_ddl(self.spark.table(table).schema) == layout.columns
            ):
                self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        partition_clause = (
            f"PARTITIONED BY (`{layout.day_column}`)" if layout.day_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({layout.columns}) USING parquet {partition_clause} {location_clause}"
        )
        if layout.day_column and SharedPath(self.spark, layout.folder).matches(
            f"{layout.day_column}="
        ):
            self.spark.catalog.recoverPartitions(table)

    def _attach_stored_tables(self) -> None:
        for name in {
            folder.partition(".")[0]
            for folder in SharedPath(self.spark, self.location).children()
        }:
            if (
                name.isidentifier()
                and not name.startswith("_")
                and not self.exists(name)
            ):
                if layout := self._noted_layout(name):
                    self._enter(name, layout)
                else:
                    self._attach_foreign_folder(name)

    def _attach_foreign_folder(self, name: str) -> None:
        try:
            self.attach(name, f"{self.location}/{name}")
        except AnalysisException as error:
            # If a table's first write was interrupted, there is no file to infer a schema from. Its job recreates it.
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise


def _types_by_name(df: DataFrame) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in df.dtypes}


def _format_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def _quote_identifier(dotted_name: str) -> str:
    return ".".join(
        "`{}`".format(part.replace("`", "``")) for part in dotted_name.split(".")
    )


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
