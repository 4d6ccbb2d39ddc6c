"""Build labeled examples from each snapshot's point-in-time features and the remaining shift of its estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import (
    minutes_between,
    to_utc_timestamp_ntz,
    to_utc_date,
    minutes_to_seconds,
)
from arrival_stability.operators.quality import require_columns
from arrival_stability.operators.quantiles import (
    nearest_rank,
    value_counts,
    find_values_at_ranks,
)
from arrival_stability.operators.series import filter_complete_snapshots
from arrival_stability.operators.timeline import (
    MAX_SLICE_ROWS,
    with_group_minimum,
    with_sequence,
)
from arrival_stability.session import materialize
from arrival_stability.tables import (
    COUNTDOWN,
    ESTIMATE,
    FETCHED_AT,
    SCHEDULED_DEPARTURE,
)

GROUP_KEY = ("stop_id", "trip_id", "route_short_name")
EXAMPLE_KEY = (*GROUP_KEY, "snapshot_number")
REQUIRED_COLUMNS = (
    *GROUP_KEY,
    FETCHED_AT,
    SCHEDULED_DEPARTURE,
    ESTIMATE,
    COUNTDOWN,
    "isrealtime",
)

# The label keeps this name regardless of the threshold, so that stored examples share one schema.
LABEL_COL = "will_shift_3plus_minutes"
SIGNED_SHIFT_COL = "actual_shift_minutes"

SHIFT_THRESHOLD_MINUTES = 3.0
MIN_GROUP_SIZE = 3
MIN_TRAINING_ROWS = 50
TEST_FRACTION = 0.25
TEST_DAYS = 3
SEED = 42

LEAD_STEP_MINUTES = 5
LEAD_RANGE_MINUTES = (-5, 60)


class InsufficientExamplesError(ValueError):
    """Raised when there are too few training examples or all of them have the same label."""


def select_model_observations(raw: DataFrame) -> DataFrame:
    """Select the raw rows that the models can use, keeping duplicates, and add the real-time flag as 0 or 1."""
    require_columns(raw, REQUIRED_COLUMNS)
    if "run_id" not in raw.columns:
        raw = raw.withColumn("run_id", F.lit(""))
    real_time_flag = F.coalesce(F.col("isrealtime").cast("int"), F.lit(0))
    return (
        filter_complete_snapshots(raw)
        .filter("route_short_name IS NOT NULL")
        .withColumn("is_real_time_flag", real_time_flag)
    )


def observation_tiebreakers() -> list[Column | str]:
    """Return the sort keys that break ties between a group's observations with the same fetch time and estimate."""
    return [
        SCHEDULED_DEPARTURE,
        "run_id",
        F.asc_nulls_last(COUNTDOWN),
        "is_real_time_flag",
    ]


def has_finite_countdown() -> Column:
    """Return a predicate that excludes null, infinite and NaN countdowns. Spark sorts NaN above infinity."""
    return F.abs(COUNTDOWN) < float("inf")


def snapshot_feature_columns() -> dict[str, Column]:
    """Return the features that can be computed from a single row of `select_model_observations`."""
    return {
        "time_to_departure_minutes": minutes_between(ESTIMATE, FETCHED_AT),
        "current_offset_minutes": minutes_between(ESTIMATE, SCHEDULED_DEPARTURE),
        "minutes_till_departure": F.col(COUNTDOWN),
        "is_real_time_flag": F.col("is_real_time_flag"),
        "hour_of_day": F.hour(to_utc_timestamp_ntz(FETCHED_AT)),
        "day_of_week": F.dayofweek(to_utc_date(FETCHED_AT)),
    }


def shift_examples(
    raw: DataFrame, threshold_minutes: float = SHIFT_THRESHOLD_MINUTES
) -> DataFrame:
    """Build one example per non-final snapshot of each trip with at least `MIN_GROUP_SIZE` snapshots at a stop."""
    return (
        build_labeled_snapshots(raw, threshold_minutes)
        .filter("is_example")
        .drop("is_example", ESTIMATE)
    )


def build_labeled_snapshots(
    raw: DataFrame, threshold_minutes: float = SHIFT_THRESHOLD_MINUTES
) -> DataFrame:
    """Return every snapshot that can be scored, with its features, shift, label and `is_example` flag.

    The shift is the difference to the group's final estimate; the label is 1 if its absolute value reaches
    the threshold. Rows without a finite countdown are dropped after snapshot numbers are assigned.
    """
    observations = select_model_observations(raw).select(
        *GROUP_KEY,
        FETCHED_AT,
        ESTIMATE,
        SCHEDULED_DEPARTURE,
        "run_id",
        COUNTDOWN,
        "is_real_time_flag",
    )
    numbered = with_sequence(
        observations, GROUP_KEY, FETCHED_AT, ESTIMATE, observation_tiebreakers()
    )
    shift = minutes_between("final_value", ESTIMATE)
    return numbered.filter(has_finite_countdown()).select(
        *GROUP_KEY,
        F.col("row_no").cast("int").alias("snapshot_number"),
        F.col("row_count").alias("snapshot_count"),
        FETCHED_AT,
        *(feature.alias(name) for name, feature in snapshot_feature_columns().items()),
        F.abs(shift).alias("remaining_eta_shift_minutes"),
        (F.abs(shift) >= threshold_minutes).cast("int").alias(LABEL_COL),
        shift.alias(SIGNED_SHIFT_COL),
        ESTIMATE,
        (
            (F.col("row_count") >= MIN_GROUP_SIZE)
            & (F.col("row_no") < F.col("row_count"))
        ).alias("is_example"),
    )


def compute_label_balance(
    examples: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return one row with the class balance and whether there are at least `min_rows` examples and both classes."""
    row_count = F.count("*")
    positives = F.count_if(F.col(LABEL_COL) == 1)
    verdict = (
        F.when(row_count < min_rows, "too_few_rows")
        .when(positives.isin(F.lit(0), row_count), "one_class")
        .otherwise("ok")
    )
    return examples.agg(
        row_count.alias("training_rows"),
        positives.alias("positive_rows"),
        F.try_divide(positives, row_count).alias("positive_share"),
        verdict.alias("verdict"),
    )


def require_both_classes(
    examples: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> None:
    """Raise `InsufficientExamplesError` unless the `compute_label_balance` verdict is "ok"."""
    balance = compute_label_balance(examples, min_rows).first()
    if balance.verdict != "ok":
        raise InsufficientExamplesError(
            f"Training needs {min_rows} examples and both classes, but there are {balance.training_rows} "
            f"examples of which {balance.positive_rows} are positive."
        )


def split_by_key_hash(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    whole_groups: bool = False,
) -> DataFrame:
    """Flag a fraction of the examples as `is_test` by key hash, so the split is independent of row order.

    Snapshots of one trip are correlated; `whole_groups` keeps each group in one split for a stricter evaluation.
    """
    num_buckets = 1_000_000
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), *(GROUP_KEY if whole_groups else EXAMPLE_KEY)),
        F.lit(num_buckets),
    )
    return examples.withColumn("is_test", bucket < test_fraction * num_buckets)


def split_by_start_day(examples: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Add each group's `start_date` and flag groups that start in the last `test_days` days as `is_test`."""
    slice_no = F.floor(F.col("snapshot_number") / MAX_SLICE_ROWS)
    dated = materialize(
        with_group_minimum(
            materialize(examples),
            GROUP_KEY,
            slice_no,
            to_utc_date(FETCHED_AT),
            "start_date",
        )
    )
    max_start_date = F.lit(dated.agg(F.max("start_date")).first()[0])
    return dated.withColumn(
        "is_test", F.datediff(max_start_date, "start_date") < test_days
    )


def summarize_shift_by_lead_time(examples: DataFrame) -> DataFrame:
    """Summarize the remaining shift by lead-time bucket and real-time flag."""
    min_lead, max_lead = LEAD_RANGE_MINUTES
    floored_lead = (
        F.floor(F.col("time_to_departure_minutes") / LEAD_STEP_MINUTES)
        * LEAD_STEP_MINUTES
    )
    lead_bucket = F.greatest(
        F.lit(min_lead), F.least(F.lit(max_lead), floored_lead)
    ).cast("int")
    group_cols = ["lead_from_minutes", "is_real_time_flag"]
    counts = materialize(
        value_counts(
            examples.withColumn("lead_from_minutes", lead_bucket),
            [*group_cols, LABEL_COL],
            minutes_to_seconds("remaining_eta_shift_minutes"),
        )
    )
    positive_counts = counts.groupBy(*group_cols).agg(
        F.sum(F.col(LABEL_COL) * F.col("frequency")).alias("shaky")
    )
    return (
        find_values_at_ranks(
            counts, group_cols, {"p50": nearest_rank(50), "p90": nearest_rank(90)}
        )
        .join(positive_counts, group_cols)
        .selectExpr(
            *group_cols,
            "size AS examples",
            "shaky / size AS shaky_share",
            "p50 / 60 AS p50_shift_minutes",
            "p90 / 60 AS p90_shift_minutes",
        )
    )
