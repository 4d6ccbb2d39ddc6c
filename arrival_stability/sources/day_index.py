"""A compact secondary index that maps keys to the day partitions containing them.

Series keys have no date, so without the index every update would have to scan all partitions for the affected series.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.operators.joins import semi_join
from arrival_stability.sources.daily_table import (
    DailyTable,
    collect_distinct_days,
    is_in_days,
)

# Compact the index into a single sorted run once it has more than this many runs.
MAX_RUNS = 64
# Maximum number of values to push down as an IN filter. Above this, the selected partitions are scanned in full.
MAX_FILTER_VALUES = 1000


@dataclass(frozen=True)
class DayIndex:
    """A sorted index from hashes of `key` to the `day_columns` values of the matching rows.

    Entries are written before their rows and are never deleted, so lookups may return false positives but never
    false negatives.
    """

    table: DailyTable
    key: Sequence[str]
    day_columns: Sequence[str]

    @classmethod
    def open(
        cls,
        table: DailyTable,
        key: Sequence[str],
        *extra_day_columns: str,
        rebuild: bool = False,
    ) -> DayIndex:
        """Open the table's index, building it from the table if it is missing or `rebuild` is set."""
        index = cls(table, key, (table.day_column, *extra_day_columns))
        if rebuild or not table.warehouse.exists(index._name):
            index._rewrite(index._entries_of(table.read()))
        return index

    def add(self, df: DataFrame) -> None:
        """Index rows that are about to be written to the table."""
        warehouse = self.table.warehouse
        warehouse.append(
            self._name, self._entries_of(df).distinct().sortWithinPartitions("key_hash")
        )
        index_df = warehouse.read(self._name)
        # Count runs by file name: files from the same write differ only in the number after `part-`.
        if (
            len(
                {
                    file.rpartition("/")[2].split("-", 2)[-1]
                    for file in index_df.inputFiles()
                }
            )
            > MAX_RUNS
        ):
            self._rewrite(index_df)

    def entries(self, keys_df: DataFrame) -> DataFrame:
        """Join each row of `keys_df` to every `day` that may contain its key. The result may have duplicates."""
        return self.table.warehouse.read(self._name).join(
            keys_df, F.col("key_hash") == F.xxhash64(*self.key)
        )

    def search(
        self, keys_df: DataFrame, hot_days: Collection[date]
    ) -> tuple[DataFrame, set[date]]:
        """Return the table rows matching `keys_df` and the days scanned. All other partitions are pruned.

        Most keys fall on `hot_days`, which are scanned in full. The few that also occur on other days are pushed down
        as a filter on the table's sort column, so only a few Parquet pages of those partitions are read.
        """
        other_entries_df = self.entries(keys_df).filter(
            ~is_in_days(F.col("day"), hot_days)
        )
        candidates_df = self.table.read(hot_days)
        other_days = collect_distinct_days(other_entries_df, "day")
        if other_days:
            other_days_df = self.table.read(other_days)
            sort_column = self.table.sort_column
            filter_values = [
                value
                for (value,) in other_entries_df.select(sort_column)
                .distinct()
                .take(MAX_FILTER_VALUES + 1)
            ]
            can_filter = (
                len(filter_values) <= MAX_FILTER_VALUES and None not in filter_values
            )
            candidates_df = candidates_df.union(
                other_days_df.filter(F.col(sort_column).isin(filter_values))
                if can_filter
                else other_days_df
            )
        return semi_join(candidates_df, keys_df), {*hot_days, *other_days}

    def _entries_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.xxhash64(*self.key).alias("key_hash"),
            F.explode(F.array(*self.day_columns)).alias("day"),
        )

    def _rewrite(self, entries_df: DataFrame) -> None:
        self.table.warehouse.replace(
            self._name, entries_df.distinct().orderBy("key_hash")
        )

    @property
    def _name(self) -> str:
        return f"{self.table.name}_days"
