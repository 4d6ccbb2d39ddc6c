"""Streaming job that assigns a trust score to each newly landed estimate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrival_stability.model.confidence import PROBABILITY_COL, ConfidenceModel
from arrival_stability.model.examples import (
    GROUP_KEY,
    REQUIRED_COLUMNS,
    has_finite_countdown,
    select_model_observations,
    observation_tiebreakers,
    snapshot_feature_columns,
)
from arrival_stability.operators.departures import (
    IngestionRun,
    validate_files,
    flatten_departures,
)
from arrival_stability.operators.joins import build_key_lookup
from arrival_stability.operators.timeline import with_sequence
from arrival_stability.plans.ledger import FileLedger
from arrival_stability.session import materialize
from arrival_stability.sources.daily_table import DailyTable, collect_distinct_days
from arrival_stability.sources.day_index import DayIndex
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse
from arrival_stability.streaming.ingest import start_file_stream
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import ESTIMATE, FETCHED_AT

SCORED_FILES = "scored_files"
SIGHTING_COUNTS = "sighting_counts"
SNAPSHOT_SCORES = "snapshot_trust_scores"

_DEPARTURE_KEY = ("file_path", "departure_no")
SCORE_COLUMNS = (
    *_DEPARTURE_KEY,
    FETCHED_AT,
    *GROUP_KEY,
    ESTIMATE,
    PROBABILITY_COL,
    "eta_trust_score",
)
_PARTITION_COLUMN = "ingestion_date"


def stream_shift_scores(
    landing: LandingFolder,
    warehouse: Warehouse,
    schedule: StreamConfig,
    model_path: str,
    *,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Score the departures in landed files with a saved model, and append the scores.

    A departure's `snapshot_number` is its row number by fetch time among the observations received so far.
    The only state kept to compute it is the observation count per trip, poll and estimate.
    """
    model = ConfidenceModel.load(warehouse.spark, model_path)

    def score_files(files: DataFrame, run: IngestionRun) -> None:
        departures = flatten_departures(validate_files(files), run)
        new_observations = materialize(
            select_model_observations(
                departures.select(
                    *_DEPARTURE_KEY, "run_id", _PARTITION_COLUMN, *REQUIRED_COLUMNS
                )
            )
        )

        count_key = [*GROUP_KEY, FETCHED_AT, ESTIMATE, _PARTITION_COLUMN, "run_id"]
        new_counts = new_observations.groupBy(*count_key).count()
        counts_table = DailyTable.open(
            warehouse,
            SIGHTING_COUNTS,
            _PARTITION_COLUMN,
            new_counts.schema,
            sort_column="trip_id",
        )
        index = DayIndex.open(counts_table, GROUP_KEY)
        matching_counts, _ = index.search(
            build_key_lookup(new_observations, GROUP_KEY),
            collect_distinct_days(new_observations, _PARTITION_COLUMN),
        )
        previous_counts = matching_counts.filter(F.col("run_id") != run.id)

        weighted_observations = new_observations.withColumn(
            "count", F.lit(1)
        ).unionByName(previous_counts, allowMissingColumns=True)
        features = (
            with_sequence(
                weighted_observations,
                GROUP_KEY,
                FETCHED_AT,
                ESTIMATE,
                [*observation_tiebreakers(), *_DEPARTURE_KEY],
                weight="count",
            )
            .filter(F.isnotnull("file_path") & has_finite_countdown())
            .withColumns(
                {**snapshot_feature_columns(), "snapshot_number": F.col("row_no")}
            )
        )
        scores = materialize(
            model.score(features).select(
                *SCORE_COLUMNS, "snapshot_number", _PARTITION_COLUMN
            )
        )
        DailyTable.open(
            warehouse, SNAPSHOT_SCORES, _PARTITION_COLUMN, scores.schema
        ).insert_missing(scores, _DEPARTURE_KEY)
        index.add(new_counts)
        counts_table.insert_missing(new_counts, count_key)

    return start_file_stream(
        FileLedger.open(warehouse, SCORED_FILES, landing),
        schedule,
        score_files,
        run_time,
        files_per_batch,
    )
