"""Rider-facing trust grades for a route or stop, derived from its 90th percentile drift in minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrival_stability.functions.text import first_non_empty

BEST_SCORE, WORST_SCORE = 100, 10
PENALTY_PER_MINUTE = 9

# Inclusive drift thresholds for high and medium trust. The tuples below are ordered high, medium, low.
HIGH_TRUST_MINUTES, MEDIUM_TRUST_MINUTES = 2, 5
TRUST_LABELS = ("High trust", "Medium trust", "Low trust")
GUIDANCE = ("Safe to trust", "Keep checking", "Add buffer")
RISK_COLORS = ("#16a34a", "#f59e0b", "#ef4444")


def trust_grade(p90_col: str) -> dict[str, Column]:
    """Return the score, buffer, label and guidance columns for the marts. All are null if the drift is null."""
    drift = _to_decimal(p90_col)
    return {
        "eta_trust_score": F.round(_drift_to_score(drift)).cast("int"),
        "suggested_buffer_minutes": F.ceil(drift).try_cast("int"),
        "eta_trust_label": _select_by_trust_level(drift, TRUST_LABELS),
        "student_guidance": _select_by_trust_level(drift, GUIDANCE),
    }


def display_grade(p90_col: str) -> dict[str, Column]:
    """Return the grade columns for charts. The score is rounded half to even and the buffer is at least one minute."""
    drift = _to_decimal(p90_col)
    return {
        "eta_trust_score": F.bround(_drift_to_score(drift)).cast("int"),
        "suggested_buffer_minutes": F.when(drift < 1, 1)
        .otherwise(F.ceil(drift))
        .try_cast("int"),
        "risk_label": _select_by_trust_level(drift, TRUST_LABELS),
        "risk_color": _select_by_trust_level(drift, RISK_COLORS),
    }


def chart_stop_label(*name_cols: str) -> Column:
    """Return the first non-empty stop name, or a placeholder if there is none."""
    return first_non_empty(*name_cols, default="Unknown stop")


def _to_decimal(minutes_col: str) -> Column:
    """Cast to decimal so that scores ending in exactly .5 round predictably."""
    return F.col(minutes_col).cast("decimal(18,6)")


def _drift_to_score(drift: Column) -> Column:
    score = BEST_SCORE - PENALTY_PER_MINUTE * drift
    return (
        F.when(score < WORST_SCORE, WORST_SCORE)
        .when(score > BEST_SCORE, BEST_SCORE)
        .otherwise(score)
    )


def _select_by_trust_level(drift: Column, values: Sequence[str]) -> Column:
    high, medium, low = values
    return (
        F.when(drift <= HIGH_TRUST_MINUTES, high)
        .when(drift <= MEDIUM_TRUST_MINUTES, medium)
        .when(drift > MEDIUM_TRUST_MINUTES, low)
    )
