"""A date-partitioned table that is updated by rewriting only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrival_stability.operators.joins import anti_join
from arrival_stability.sources.files import SharedPath
from arrival_stability.sources.warehouse import SchemaMismatchError, Warehouse


def collect_distinct_days(df: DataFrame, day_column: Column | str) -> set[date]:
    """Collect the distinct days to the driver. This is safe because dates have low cardinality."""
    return {row[0] for row in df.select(day_column).distinct().collect()}


def is_in_days(day_column: Column, days: Collection[date]) -> Column:
    return day_column.isin([F.expr(f"DATE '{day}'") for day in sorted(days)])


@dataclass(frozen=True)
class DailyTable:
    """A warehouse table partitioned by `day_column`. Reads and appends also work without that partitioning.

    Parquet has no transactions, so a crash during an overwrite can lose a partition. Replacement
    partitions are therefore staged first and recorded in a pending marker until they are published.
    The next `open` completes any pending publish, so an interrupted job can safely be rerun.

    If `sort_column` is set, each file is sorted by it so that filters on it can skip most Parquet pages.
    """

    warehouse: Warehouse
    name: str
    day_column: str
    sort_column: str | None = None

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: str,
        day_column: str,
        schema: StructType,
        sort_column: str | None = None,
    ) -> DailyTable:
        """Open the table, creating it if it does not exist and completing any pending overwrite."""
        warehouse.ensure(name, schema, day_column)
        table = cls(warehouse, name, day_column, sort_column)
        if marker_text := table._pending_note.read_text():
            version, *days = marker_text.split()
            table._publish_pending(version, set(map(date.fromisoformat, days)))
        return table

    @classmethod
    def rebuild(
        cls,
        warehouse: Warehouse,
        name: str,
        day_column: str,
        df: DataFrame,
        sort_column: str | None = None,
    ) -> DailyTable:
        """Replace the entire table with `df`, discarding any pending overwrite."""
        table = cls(warehouse, name, day_column, sort_column)
        table._pending_note.write_text("")
        warehouse.replace(name, table._gathered(df), day_column)
        return table

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days using partition pruning, or the whole table if `days` is None."""
        df = self.warehouse.read(self.name)
        return (
            df if days is None else df.filter(is_in_days(F.col(self.day_column), days))
        )

    def size(self, days: Collection[date] | None = None) -> int:
        """Return the total size in bytes of the files that `read` scans for these days."""
        location = self.warehouse.location_of(self.name)
        is_full_scan = days is None or not self._is_laid_out()
        folders = (
            [location]
            if is_full_scan
            else [f"{location}/{self.day_column}={day}" for day in days]
        )
        return sum(
            SharedPath(self.warehouse.spark, folder).size() for folder in folders
        )

    def append(self, df: DataFrame, days: Collection[date]) -> None:
        """Append `df`, whose rows must all fall on `days`.

        Partitions are registered in the catalog before the write. Spark would register them last, so a crash
        just before that step would hide the written rows from a retry, which would then write duplicates.
        """
        conformed_df = self.warehouse.conforming(self.name, self._gathered(df))
        if days:
            if self._is_laid_out():
                self._register(days)
            self.warehouse.append(self.name, conformed_df)

    def insert_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet. The key must determine the day partition."""
        days = collect_distinct_days(df, self.day_column)
        self.append(anti_join(df, self.read(days).select(*key_columns)), days)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. The key must determine the day partition."""
        self.replace_rows(
            df.select(*key_columns), df, collect_distinct_days(df, self.day_column)
        )

    def replace_rows(
        self, delete_keys_df: DataFrame, df: DataFrame, days: Collection[date]
    ) -> None:
        """Within `days`, delete the rows that match `delete_keys_df` on all of its columns, and insert `df`."""
        self.replace_days(
            anti_join(self.read(days), delete_keys_df).unionByName(df), days
        )

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for `days` with `df`, truncating those without rows. Other days are unchanged."""
        if not days:
            return
        if not self._is_laid_out():
            raise SchemaMismatchError(
                f"{self.name} is not partitioned by {self.day_column}."
            )
        conformed_df = self.warehouse.conforming(self.name, self._gathered(df))
        if self._registered_days().isdisjoint(days):
            self._overwrite(conformed_df, days)
            return
        version = uuid.uuid4().hex
        conformed_df.write.parquet(self._pending_folder(version))
        self._pending_note.write_text(" ".join([version, *map(date.isoformat, days)]))
        self._publish_pending(version, set(days))
        SharedPath(self.warehouse.spark, self._pending_folder(version)).remove()

    def _publish_pending(self, version: str, days: set[date]) -> None:
        spark = self.warehouse.spark
        pending_df = spark.read.schema(spark.table(self._table).schema).parquet(
            self._pending_folder(version)
        )
        self._overwrite(pending_df, days)
        for day in days - collect_distinct_days(pending_df, self.day_column):
            empty_df = pending_df.drop(self.day_column).filter("false")
            spark.sql(
                f"INSERT OVERWRITE {self._table} {self._partition(day)} TABLE {{nothing}}",
                nothing=empty_df,
            )
        self._pending_note.write_text("")

    def _overwrite(self, df: DataFrame, days: Collection[date]) -> None:
        writer = df.write.partitionBy(self.day_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.warehouse.location_of(self.name), "overwrite")
        self._register(days)

    def _register(self, days: Collection[date]) -> None:
        partition_specs = " ".join(map(self._partition, days))
        self.warehouse.spark.sql(
            f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partition_specs}"
        )

    def _registered_days(self) -> set[date]:
        partitions = self.warehouse.spark.sql(
            f"SHOW PARTITIONS {self._table}"
        ).collect()
        return {
            date.fromisoformat(spec.removeprefix(f"{self.day_column}="))
            for (spec,) in partitions
        }

    def _is_laid_out(self) -> bool:
        return self.warehouse.is_laid_out_by(self.name, self.day_column)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day to avoid small files, and sort if configured. Spark splits large days across tasks."""
        rebalanced_df = df.hint("rebalance", self.day_column)
        return (
            rebalanced_df.sortWithinPartitions(self.day_column, self.sort_column)
            if self.sort_column
            else rebalanced_df
        )

    def _partition(self, day: date) -> str:
        return f"PARTITION (`{self.day_column}` = '{day}')"

    @property
    def _table(self) -> str:
        return self.warehouse.qualified(self.name)

    @property
    def _pending_note(self) -> SharedPath:
        return SharedPath(
            self.warehouse.spark, f"{self.warehouse.location}/_pending/{self.name}.days"
        )

    def _pending_folder(self, version: str) -> str:
        return f"{self.warehouse.location}/_pending/{self.name}-{version}"
