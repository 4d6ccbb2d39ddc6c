"""Decompose drift into route and stop effects, so that neither confounds the other.

This is ridge regression on two crossed factors. Series are aggregated to one cell per route and stop. Given
the route effects, each stop's effect has a closed form, which leaves a linear system over routes. That
is solved by conjugate gradients; all vectors stay DataFrames, and each step is one pass over the cells.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.functions.clock import minutes_to_seconds
from arrival_stability.operators.marts import filter_named_routes
from arrival_stability.session import new_scratch_path, write_through

DRIFT_LIMIT_MINUTES = 60
RIDGE_PENALTY = 10.0
TOLERANCE_MINUTES = 0.005


def fit_drift_effects(
    metrics: DataFrame,
    *,
    penalty: float = RIDGE_PENALTY,
    tolerance: float = TOLERANCE_MINUTES,
    drift_limit: int = DRIFT_LIMIT_MINUTES,
) -> DataFrame:
    """Return one row per route name and per stop, with its effect within `tolerance` of the exact solution."""
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive.")
    capped_seconds = F.least(
        minutes_to_seconds("drift_minutes"), F.lit(drift_limit * 60)
    )
    scratch_dir = new_scratch_path(metrics.sparkSession, "effects")
    cells = write_through(
        filter_named_routes(metrics)
        .groupBy(
            F.col("route_short_name").alias("route"), F.col("stop_id").alias("stop")
        )
        .agg(F.count("*").alias("cell_trips"), F.sum(capped_seconds).alias("seconds")),
        f"{scratch_dir}/cells",
    )
    overall_mean = (
        cells.agg(F.sum("seconds") / F.sum("cell_trips") / 60).first()[0] or 0.0
    )
    routes, stops = (
        write_through(
            _aggregate_by_factor(cells, factor, overall_mean, penalty),
            f"{scratch_dir}/{factor}s",
        )
        for factor in ("route", "stop")
    )

    route_effects = _solve_route_effects(
        cells, routes, stops, tolerance * penalty, scratch_dir
    ).select("route", "effect")
    stop_effects = stops.join(
        _sum_by_factor(cells, route_effects, "stop"), "stop"
    ).withColumn("effect", F.expr("(excess - summed) / stiffness"))
    return _format_effects(routes.join(route_effects, "route"), "route").union(
        _format_effects(stop_effects, "stop")
    )


def _aggregate_by_factor(
    cells: DataFrame, factor: str, overall_mean: float, penalty: float
) -> DataFrame:
    """Aggregate cells by route or stop.

    `excess` is the total drift above the overall mean, and `stiffness` is the normal equations' diagonal.
    """
    trips = F.sum("cell_trips")
    minutes = F.sum("seconds") / 60
    return cells.groupBy(factor).agg(
        trips.alias("trips"),
        (minutes / trips).alias("mean"),
        (minutes - trips * overall_mean).alias("excess"),
        (trips + penalty).alias("stiffness"),
    )


def _solve_route_effects(
    cells: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    max_residual: float,
    scratch_dir: str,
) -> DataFrame:
    """Run preconditioned conjugate gradients until no absolute residual exceeds `max_residual`.

    The normal equations are diagonally dominant by exactly the penalty. By Varah's bound, the error in
    each effect is then at most the largest residual divided by the penalty.
    """
    stop_corrections = (
        cells.join(stops, "stop")
        .groupBy("route")
        .agg(
            F.expr("sum(cell_trips / stiffness * excess) AS excess_taken"),
            F.expr("sum(cell_trips / stiffness * cell_trips) AS stiffness_taken"),
        )
    )
    state = (
        routes.join(stop_corrections, "route")
        .selectExpr(
            "route",
            "stiffness",
            "stiffness - stiffness_taken AS diagonal",
            "0D AS effect",
            "excess - excess_taken AS residual",
        )
        .withColumn("direction", F.expr("residual / diagonal"))
    )
    for iteration in itertools.count():
        stop_sums = stops.join(
            _sum_by_factor(cells, state.select("route", "direction"), "stop"), "stop"
        )
        route_sums = _sum_by_factor(
            cells,
            stop_sums.selectExpr("stop", "summed / stiffness AS response"),
            "route",
        )
        state_with_matvec = write_through(
            state.join(route_sums, "route").withColumn(
                "image", F.expr("stiffness * direction - summed")
            ),
            f"{scratch_dir}/iteration-{iteration}",
        )
        stats = state_with_matvec.selectExpr(
            "max(abs(residual)) AS worst",
            "sum(direction * image) AS curvature",
            "sum(residual * residual / diagonal) AS energy",
            "sum(residual * image / diagonal) AS overlap",
            "sum(image * image / diagonal) AS image_energy",
        ).first()
        if stats.worst is None or stats.worst <= max_residual:
            return state_with_matvec
        alpha = stats.energy / stats.curvature
        beta = (
            stats.energy - 2 * alpha * stats.overlap + alpha**2 * stats.image_energy
        ) / stats.energy
        residual = F.col("residual") - alpha * F.col("image")
        state = state_with_matvec.drop("summed").withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("diagonal") + beta * F.col("direction"),
            }
        )


def _sum_by_factor(cells: DataFrame, vector: DataFrame, factor: str) -> DataFrame:
    """For each level of `factor`, compute the trip-weighted sum of a (level, value) vector on the other factor."""
    other_factor, value_col = vector.columns
    return (
        cells.join(vector, other_factor)
        .groupBy(factor)
        .agg(F.expr(f"sum(cell_trips * {value_col}) AS summed"))
    )


def _format_effects(effects: DataFrame, factor: str) -> DataFrame:
    return effects.selectExpr(
        f"'{factor}' AS kind",
        f"{factor} AS entity",
        "trips AS observed_trips",
        "mean AS mean_drift_minutes",
        "effect AS effect_minutes",
    )
