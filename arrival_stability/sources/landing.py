"""Read and write the landing folder that receives the poller's JSON envelopes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from arrival_stability.session import appending, materialize, create_small_df
from arrival_stability.sources.daily_table import collect_distinct_days, is_in_days
from arrival_stability.sources.files import UNLIMITED_FILE_AGE, SharedPath
from arrival_stability.sources.listing import list_files, read_files

FILES_SCHEMA = "file_path string, modified_at timestamp, content string"
FILE_COLUMNS = ("file_path", "modified_at", "content")
LISTING_COLUMNS = ("file_path", "modified_at", "pack")

_PACK_SCHEMA = f"{FILES_SCHEMA}, version long, is_replacement boolean"


def landing_day() -> Column:
    """Parse the date from a file's top-level folder name. Files outside a dated folder default to 1970-01-01."""
    folder_date = F.regexp_extract("file_path", r"^(2\d{3}-\d\d-\d\d)/", 1).try_cast(
        "date"
    )
    return F.coalesce(folder_date, F.lit(date(1970, 1, 1)))


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder exposed as rows of `file_path` (relative to `path`), `modified_at` and full `content`.

    The poller writes one JSON document per file. Billions of small files are slow to list and open, so a folder
    can instead be `packed`: compacted into Parquet files ("packs") with those three columns, as written by `add`.
    """

    path: str
    packed: bool = False
    label: str | None = None

    @property
    def origin(self) -> str:
        """The folder's name in audit rows and reports: `label` if set, otherwise `path`."""
        return (self.label or self.path).rstrip("/")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files, regardless of name or size. A missing folder returns no rows."""
        if not self.packed:
            return self.open(self.listing(spark)).filter("content IS NOT NULL")
        return _repartition_across_cores(
            self.stored(spark).select(*FILE_COLUMNS), self._packs(spark)
        )

    def listing(
        self, spark: SparkSession, days: Collection[date] | None = None
    ) -> DataFrame:
        """List file metadata, optionally filtered by `landing_day`. `open` uses `pack` to locate packed files."""
        day_filter = F.lit(True) if days is None else is_in_days(landing_day(), days)
        if self.packed:
            return self.stored(spark).filter(day_filter).select(*LISTING_COLUMNS)
        return list_files(
            spark, SharedPath(spark, self.path).uri, day_filter
        ).withColumn("pack", F.expr("bigint(NULL)"))

    def listing_stream(
        self, spark: SparkSession, packs_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the `listing` of a packed folder as packs arrive, oldest first, with no file age limit."""
        SharedPath(spark, self.path).make_folder()
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if packs_per_batch:
            reader = reader.option("maxFilesPerTrigger", packs_per_batch)
        return self._packs(spark, reader=reader).select(*LISTING_COLUMNS)

    def open(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files without opening any other file or pack. Missing files have null `content`."""
        spark = listing_df.sparkSession
        if not self.packed:
            return read_files(listing_df, SharedPath(spark, self.path).uri)
        pack_ids_sql = ", ".join(
            f"{pack_id}L"
            for (pack_id,) in listing_df.select("pack").dropna().distinct().collect()
        )
        packs_df = self._packs(spark).filter(
            f"pack IN ({pack_ids_sql})" if pack_ids_sql else "false"
        )
        found_df = packs_df.join(listing_df, ["file_path", "pack"], "left_semi")
        missing_df = listing_df.join(
            packs_df, ["file_path", "pack"], "left_anti"
        ).withColumn("content", F.expr("string(NULL)"))
        return _repartition_across_cores(
            found_df.select(*FILE_COLUMNS).union(missing_df.select(*FILE_COLUMNS)),
            packs_df,
        )

    def add(self, files_df: DataFrame) -> None:
        """Append files and any extra columns, partitioned by `day`. The highest `version` of a path takes precedence.

        Packs are append-only. Replacements are flagged with `is_replacement`, and readers skip superseded rows.
        """
        if not self.packed:
            raise ValueError("Only a packed landing folder can be written to.")
        spark = files_df.sparkSession
        existing_partitions = SharedPath(spark, self.path).children()
        partition_paths = [
            f"{self.path}/day={day}"
            for day in collect_distinct_days(files_df, "day")
            if f"day={day}" in existing_partitions
        ]
        if partition_paths:
            grouped_by_path = (
                spark.read.schema(_PACK_SCHEMA)
                .parquet(*partition_paths)
                .groupBy("file_path")
            )
            latest_versions_df = grouped_by_path.agg(
                F.max("version").alias("landed"), F.lit(True).alias("is_replacement")
            )
            new_or_updated_df = files_df.join(
                latest_versions_df, "file_path", "left"
            ).filter("isnull(is_replacement) OR version > landed")
            files_df = materialize(new_or_updated_df.drop("landed"))
            if not files_df.filter("is_replacement").isEmpty():
                self._replacement_marker(spark).write_text("")
        with appending(files_df.hint("rebalance", "day")) as writer:
            writer.parquet(self.path, partitionBy="day")

    def stored(
        self, spark: SparkSession, extra_columns: StructType | None = None
    ) -> DataFrame:
        """Read the latest version of each file in a packed folder, including any `extra_columns` written by `add`."""
        packs_df = self._packs(spark, extra_columns)
        if not self._replacement_marker(spark).exists():
            return packs_df
        replacements_df = packs_df.filter("is_replacement").selectExpr(
            "file_path AS replaced", "version AS newer"
        )
        return packs_df.join(
            replacements_df,
            F.expr("file_path = replaced AND version < newer"),
            "left_anti",
        )

    def _packs(
        self,
        spark: SparkSession,
        extra_columns: StructType | None = None,
        reader: DataFrameReader | DataStreamReader | None = None,
    ) -> DataFrame:
        base_schema = StructType.fromDDL(_PACK_SCHEMA)
        schema = StructType(
            [
                *base_schema,
                *(
                    field
                    for field in extra_columns or ()
                    if field.name not in base_schema.names
                ),
            ]
        )
        if not SharedPath(spark, self.path).exists():
            return create_small_df(spark, [], schema.add("pack", "long"))
        packs_df = (
            (reader or spark.read)
            .schema(schema)
            .parquet(self.path, recursiveFileLookup=True)
        )
        return packs_df.withColumn("pack", F.xxhash64("_metadata.file_name"))

    def _replacement_marker(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, f"{self.path}/_has_replacements")


def _repartition_across_cores(files_df: DataFrame, packs_df: DataFrame) -> DataFrame:
    """Repartition small scans: JSON compresses so well that one small, unsplit pack can take minutes to parse."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(num_cores, "file_path")
        if packs_df.rdd.getNumPartitions() <= num_cores
        else files_df
    )
