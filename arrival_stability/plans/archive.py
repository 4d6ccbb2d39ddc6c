"""Archive the feed's departure responses as envelopes in the landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import to_utc_date
from arrival_stability.operators.polls import (
    validate_responses,
    summarize_poll_outcomes,
    build_envelopes,
)
from arrival_stability.session import materialize
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.sources.warehouse import Warehouse

POLL_OUTCOMES_TABLE = "poll_outcomes"


@dataclass(frozen=True)
class ArchiveResult:
    """The envelopes currently in the landing folder, with full paths, and the poll outcome for each stop."""

    envelopes: DataFrame
    outcomes: DataFrame


def archive_responses(
    responses: DataFrame,
    detail_responses: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
) -> ArchiveResult:
    """Write each valid response to a packed landing folder and store the outcome of every poll.

    Idempotent: reruns do not duplicate envelopes. A later response for the same path replaces the stored one.
    """
    validated = materialize(validate_responses(responses))
    envelopes = materialize(build_envelopes(validated, detail_responses))
    file_metadata = {
        "modified_at": F.current_timestamp(),
        "day": to_utc_date("fetch_timestamp"),
        "version": F.col("response_id"),
    }
    landing.add(envelopes.withColumns(file_metadata))
    outcomes = warehouse.replace(
        POLL_OUTCOMES_TABLE, summarize_poll_outcomes(validated)
    )
    stored = landing.stored(warehouse.spark, envelopes.schema).select(
        *envelopes.columns
    )
    return ArchiveResult(
        stored.withColumn(
            "file_path", F.concat(F.lit(f"{landing.origin}/"), "file_path")
        ),
        outcomes,
    )
