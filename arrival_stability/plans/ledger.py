"""Track the landed files a job has claimed, for exactly-once processing in both batch and streaming mode."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrival_stability.operators.departures import IngestionRun
from arrival_stability.operators.envelopes import filter_landing_files
from arrival_stability.operators.ranking import last_per_group
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable
from arrival_stability.sources.files import SharedPath
from arrival_stability.sources.landing import LandingFolder, landing_day
from arrival_stability.sources.warehouse import Warehouse

_PARTITION_COLUMN = "landing_day"
_CLAIM_SCHEMA = f"file_path string, modified_at timestamp, pack long, run_id string, {_PARTITION_COLUMN} date"

# Callback that processes a run's loaded files. It is retried with the same files if the run was interrupted.
RunHandler = Callable[[DataFrame, IngestionRun], object]


@dataclass(frozen=True)
class FileLedger:
    """A table of file claims partitioned by landing day, plus two state files. Not safe for concurrent runs.

    The `open` state file identifies the unfinished run. The `settled` state file holds a digest of each day's file
    names from when all of them had been claimed. Files can arrive days late, so every run lists all folders on the
    executors. However, claims are read only for days whose digest changed, and only newly claimed files are opened.
    """

    claims: DailyTable
    landing: LandingFolder

    @classmethod
    def open(
        cls, warehouse: Warehouse, name: str, landing: LandingFolder
    ) -> FileLedger:
        """Open the ledger, creating it if needed. A legacy unpartitioned ledger is migrated to daily partitions."""
        schema = StructType.fromDDL(_CLAIM_SCHEMA)
        if warehouse.exists(name) and not warehouse.is_laid_out_by(
            name, _PARTITION_COLUMN
        ):
            dated_claims = warehouse.read(name).withColumn(
                _PARTITION_COLUMN, landing_day()
            )
            DailyTable.rebuild(
                warehouse, name, _PARTITION_COLUMN, dated_claims.to(schema)
            )
        return cls(DailyTable.open(warehouse, name, _PARTITION_COLUMN, schema), landing)

    def take(
        self,
        run: IngestionRun,
        handler: RunHandler,
        candidates: DataFrame | None = None,
        limit: int | None = None,
    ) -> bool:
        """Resume any interrupted run, then claim any unclaimed files for `run` and pass them to `handler`.

        `candidates` restricts the selection to a subset of the folder's listing. With a `limit`, at most that many
        files are claimed, oldest first, and the return value indicates whether more may be pending.
        """
        self._finish_open_run(handler)
        settled_digests = json.loads(self._note("settled").read_text() or "{}")
        if candidates is None:
            listing = self._changed_days(settled_digests)
        else:
            listing = last_per_group(candidates, ["file_path"], ["modified_at"])
        listing = materialize(
            filter_landing_files(listing).withColumn(_PARTITION_COLUMN, landing_day())
        )
        digests = _compute_daily_digests(listing)

        unclaimed = listing.join(
            self.claims.read(_parse_dates(digests)), "file_path", "left_anti"
        )
        if limit:
            unclaimed = materialize(
                unclaimed.orderBy("modified_at", "file_path").limit(limit)
            )
        counts_by_day = {
            str(day): count
            for day, count in unclaimed.groupBy(_PARTITION_COLUMN).count().collect()
        }
        if counts_by_day:
            self._note("open").write_text(
                json.dumps(
                    {
                        "id": run.id,
                        "time": run.time.isoformat(),
                        "days": [*counts_by_day],
                    }
                )
            )
            self.claims.append(
                unclaimed.withColumn("run_id", F.lit(run.id)),
                _parse_dates(counts_by_day),
            )
            self._finish_open_run(handler)

        limit_reached = sum(counts_by_day.values()) == limit
        if candidates is None and not limit_reached:
            self._note("settled").write_text(json.dumps(settled_digests | digests))
        return limit_reached

    def _changed_days(self, settled_digests: dict[str, str]) -> DataFrame:
        spark = self.claims.warehouse.spark
        if not settled_digests:
            return self.landing.listing(spark)
        digests = _compute_daily_digests(
            filter_landing_files(self.landing.listing(spark))
        )
        return self.landing.listing(
            spark,
            _parse_dates(
                [day for day in digests if digests[day] != settled_digests.get(day)]
            ),
        )

    def _finish_open_run(self, handler: RunHandler) -> None:
        if open_run := json.loads(self._note("open").read_text() or "{}"):
            claimed = self.claims.read(_parse_dates(open_run["days"])).filter(
                F.col("run_id") == open_run["id"]
            )
            handler(
                self.landing.open(claimed),
                IngestionRun(open_run["id"], datetime.fromisoformat(open_run["time"])),
            )
            self._note("open").write_text("")

    def _note(self, suffix: str) -> SharedPath:
        warehouse = self.claims.warehouse
        return SharedPath(
            warehouse.spark,
            f"{warehouse.location}/_ledgers/{self.claims.name}.{suffix}",
        )


def _compute_daily_digests(listing: DataFrame) -> dict[str, str]:
    """Compute a digest of each landing day's file paths, for change detection."""
    digest = F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64("file_path")))
    return {
        str(day): value
        for day, value in listing.groupBy(landing_day()).agg(digest).collect()
    }


def _parse_dates(iso_dates: Collection[str]) -> set[date]:
    return set(map(date.fromisoformat, iso_dates))
