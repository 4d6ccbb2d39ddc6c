"""Tests for feature encoding, model training, evaluation and streaming inference."""

from __future__ import annotations

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arrival_stability.model import evaluation, examples
from arrival_stability.model.confidence import (
    PROBABILITY_COL,
    BoostingParams,
    ConfidenceModel,
    ModelNotFoundError,
)
from arrival_stability.model.examples import EXAMPLE_KEY, GROUP_KEY, LABEL_COL
from arrival_stability.model.features import (
    CATEGORY_CODE_COLUMNS,
    FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoder,
)
from arrival_stability.operators.quality import MissingColumnsError
from arrival_stability.plans import training
from arrival_stability.plans.scoring import score_history
from arrival_stability.queries import models, streams
from arrival_stability.queries.definitions import load_sql_definition
from arrival_stability.queries.inputs import (
    LEGACY_RAW,
    create_warehouse_with_tables,
    open_landing_folder,
    read_raw_table,
)
from arrival_stability.session import materialize, new_scratch_path, create_small_df
from arrival_stability.sources.landing import LandingFolder
from arrival_stability.streaming import scoring
from arrival_stability.streaming.replay import replay_files
from arrival_stability.streaming.runner import StreamConfig
from arrival_stability.tables import RAW
from tests.builders import (
    at,
    make_departure,
    make_envelope,
    make_df,
    write_landing_files,
    make_snapshot,
)
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stop_before_write

KEY_COLUMNS = list(EXAMPLE_KEY)
KEY_SCHEMA = (
    "stop_id string, trip_id string, route_short_name string, snapshot_number int"
)
SCORE_SCHEMA = "shaky_eta_probability double, prediction int, eta_trust_score int"

# A small ensemble is enough for data flow tests. Model quality is tested with the full 200 trees.
SMALL_BOOSTING_CONFIG = BoostingParams(trees=5)

LATEST_EXAMPLES_SQL = f"""
    SELECT * FROM (
        SELECT *, min(ingestion_timestamp) OVER (PARTITION BY {", ".join(GROUP_KEY)})::DATE AS start_date
        FROM ({load_sql_definition("shift_examples")})
    )
    QUALIFY start_date >= max(start_date) OVER () - 2
"""


def compute_pairwise_auc(labels, probabilities) -> float:
    margins = np.subtract.outer(
        probabilities[labels == 1].to_numpy(), probabilities[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def compute_rank_auc(labels, probabilities) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        probabilities.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def format_schema(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def make_stable_trip(num_polls: int) -> list[dict]:
    return [
        make_snapshot(at(f"11:{minute:02}"), at("12:20"), minutestilldeparture=5.0)
        for minute in range(num_polls)
    ]


@pytest.fixture(scope="module")
def trained(spark, medium_folder) -> training.Training:
    return training.train_confidence_model(
        create_warehouse_with_tables(spark, medium_folder, RAW)
    )


@pytest.fixture(scope="module")
def model_path(spark, trained) -> str:
    path = new_scratch_path(spark, "model")
    trained.model.save(path)
    return path


@pytest.fixture
def fitted_already(trained):
    """Patch `ConfidenceModel.fit` to reuse the model already trained on the medium dataset."""
    with mock.patch.object(ConfidenceModel, "fit", return_value=trained.model):
        yield


@pytest.fixture
def quick_fits():
    """Train with a tenth of the usual trees, so quality thresholds that pass here are conservative."""
    original_fit = ConfidenceModel.fit
    with mock.patch.object(
        ConfidenceModel,
        "fit",
        lambda df, boosting: original_fit(df, replace(boosting, trees=20)),
    ):
        yield


def test_features_are_scaled_and_encoded_using_training_split_only(spark, odd_folder):
    matrix = models.shift_feature_matrix(spark, odd_folder).toPandas()
    expected = run_sql(
        odd_folder, load_sql_definition("shift_training_set")
    ).to_pandas()
    merged = matrix.merge(expected, on=KEY_COLUMNS, validate="one_to_one")
    train = merged[~merged.is_test]

    assert len(merged) == len(matrix) == len(expected)
    assert abs(merged.is_test.sum() - len(merged) / 4) <= 2 * len(merged) ** 0.5
    assert (merged.actual == merged[LABEL_COL]).all()
    for name in NUMERIC_FEATURES:
        assert np.allclose(
            merged[f"z_{name}"],
            (merged[name] - train[name].mean()) / train[name].std(ddof=0),
        )
    for name, code_col in CATEGORY_CODE_COLUMNS.items():
        assert (
            merged[code_col]
            == pd.Categorical(merged[name], sorted(set(train[name]))).codes
        ).all()


def test_encoder_handles_unseen_categories_constant_columns_and_empty_training_set(
    spark,
):
    train_df = examples.shift_examples(make_df(spark, RAW, make_stable_trip(4)))
    unseen_df = train_df.withColumns(
        {"stop_id": F.lit("new"), "minutes_till_departure": F.lit(7.0)}
    )
    columns = ("stop_code", "route_code", "z_minutes_till_departure")
    assert FeatureEncoder.fit(train_df).transform(unseen_df).select(
        *columns
    ).first() == (-1, 0, 2.0)
    assert FeatureEncoder.fit(train_df.limit(0)).transform(unseen_df).select(
        *columns
    ).first() == (-1, -1, None)


def test_group_split_keeps_each_trip_in_one_split(spark, small_folder):
    split_df = examples.split_by_key_hash(
        examples.shift_examples(read_raw_table(spark, small_folder)), whole_groups=True
    )
    test_fractions = split_df.toPandas().groupby(list(GROUP_KEY)).is_test.mean()
    assert set(test_fractions) == {0, 1}


def test_training_rejects_missing_columns_too_few_examples_and_single_class(
    spark, warehouse
):
    shifted_trip = [*make_stable_trip(49), make_snapshot(at("12:00"), at("12:23"))]
    shifted_trip[0]["estimateddeparture"] = at("12:23")
    cases = (
        (
            make_df(spark, RAW, make_stable_trip(3)).drop("isrealtime"),
            MissingColumnsError,
            "isrealtime",
        ),
        (
            make_df(spark, RAW, shifted_trip),
            examples.InsufficientExamplesError,
            "49 examples of which 48",
        ),
        (
            make_df(spark, RAW, make_stable_trip(60)),
            examples.InsufficientExamplesError,
            "59 examples of which 0",
        ),
    )
    for raw_df, expected_error, message in cases:
        warehouse.replace(RAW, raw_df)
        with pytest.raises(expected_error, match=message):
            training.train_confidence_model(warehouse)


def test_training_is_deterministic_regardless_of_partitioning(spark, small_folder):
    examples_df = materialize(
        examples.shift_examples(read_raw_table(spark, small_folder))
    )
    first, second = (
        ConfidenceModel.fit(df, SMALL_BOOSTING_CONFIG).score(examples_df)
        for df in (examples_df, examples_df.repartition(5))
    )
    assert_same_rows(first, second)


def test_holdout_quality_and_evaluation_report(trained):
    scored = trained.scored.toPandas()
    holdout = scored[scored.is_test]
    report = trained.evaluation.first()

    assert trained.model.trees.getNumTrees == 200
    assert (
        scored.eta_trust_score == np.round(100 - 100 * scored[PROBABILITY_COL])
    ).all()
    assert (scored.prediction == (scored[PROBABILITY_COL] > 0.5)).all()
    assert report[:3] == (len(scored), scored[LABEL_COL].sum(), len(holdout))
    assert (
        list(report[3:7])
        == pd.crosstab(holdout[LABEL_COL], holdout.prediction)
        .to_numpy()
        .ravel()
        .tolist()
    )
    assert report.accuracy == pytest.approx(
        (holdout[LABEL_COL] == holdout.prediction).mean()
    )
    assert report.auc == pytest.approx(
        compute_pairwise_auc(holdout[LABEL_COL], holdout[PROBABILITY_COL])
    )
    assert report.auc > 0.8


def test_feature_importances_and_route_scores_match_trained_model(trained):
    importance = trained.importance.toPandas()
    assert sorted(importance.feature) == sorted(FEATURES)
    assert importance.importance.sum() == pytest.approx(1)
    assert importance.importance.is_monotonic_decreasing and list(
        importance.sort_rank
    ) == list(range(1, 10))

    routes = (
        trained.route_scores.toPandas()
        .set_index("route_short_name")
        .sort_values("sort_rank")
    )
    by_route = trained.scored.where("is_test").toPandas().groupby("route_short_name")
    assert routes.scored_snapshots.to_dict() == by_route.size().to_dict()
    for name in (PROBABILITY_COL, "eta_trust_score"):
        assert routes[f"avg_{name}"].to_dict() == pytest.approx(
            by_route[name].mean().to_dict(), abs=0.00051
        )
    assert (
        routes[f"avg_{PROBABILITY_COL}"].is_monotonic_decreasing
        and routes.in_chart.sum() == 15
    )
    bands = pd.cut(
        routes.avg_eta_trust_score,
        [0, 50, 75, 101],
        right=False,
        labels=["red", "amber", "green"],
    )
    assert list(routes.band) == list(bands)


def test_training_queries_return_model_scores_and_reports(
    spark, medium_folder, trained, fitted_already
):
    scores = models.shift_model_train(spark, medium_folder)
    assert (
        format_schema(scores)
        == f"{KEY_SCHEMA}, actual int, is_test boolean, {SCORE_SCHEMA}"
    )
    assert_same_rows(
        scores,
        trained.scored.withColumnRenamed(LABEL_COL, "actual").select(*scores.columns),
    )
    assert scores.select(KEY_COLUMNS).distinct().count() == scores.count()
    assert_same_rows(
        models.shift_model_evaluation(spark, medium_folder), trained.evaluation
    )
    assert_same_rows(
        models.shift_feature_importance(spark, medium_folder), trained.importance
    )
    assert_same_rows(
        models.route_model_scores(spark, medium_folder), trained.route_scores
    )


def test_max_examples_limits_training_set_size(spark, small_folder):
    examples_df = materialize(
        examples.shift_examples(read_raw_table(spark, small_folder))
    )
    with mock.patch(
        "arrival_stability.model.confidence.GBTClassifier"
    ) as mock_classifier:
        ConfidenceModel.fit(examples_df, BoostingParams(max_examples=100))
    assert mock_classifier().fit.call_args.args[0].count() == 100 < examples_df.count()


def test_auc_counts_ties_as_half_and_is_null_for_single_class_group(spark):
    rows = [
        ("b", 0.2, 0),
        ("b", 0.6, 0),
        ("b", 0.6, 1),
        ("b", 0.9, 1),
        ("a", 0.7, 1),
        ("a", 0.1, 1),
    ]
    scored = create_small_df(
        spark, rows, f"day string, {PROBABILITY_COL} double, {LABEL_COL} int"
    )
    predicted = scored.selectExpr("*", f"int({PROBABILITY_COL} > 0.5) AS prediction")
    metrics = evaluation.compute_classification_metrics(predicted, ["day"])
    assert sorted(metrics.select("day", "accuracy", "auc").collect()) == [
        ("a", 0.5, None),
        ("b", 0.75, 3.5 / 4),
    ]


def test_forward_test_scores_only_latest_trips_and_reports_per_day(
    spark, medium_folder
):
    result = training.forward_test(
        create_warehouse_with_tables(spark, medium_folder, RAW),
        boosting=SMALL_BOOSTING_CONFIG,
    )
    expected = run_sql(medium_folder, LATEST_EXAMPLES_SQL)
    assert_same_rows(result.scored.select(*expected.column_names), expected)
    scored = result.scored.toPandas()
    assert scored[PROBABILITY_COL].between(0, 1).all()
    assert (
        dict(result.by_day.select("start_date", "test_rows").collect())
        == scored.start_date.value_counts().to_dict()
    )


def test_forward_test_auc_is_better_than_chance(spark, large_folder, quick_fits):
    result = models.shift_model_forward_test(spark, large_folder)
    assert (
        format_schema(result)
        == f"{KEY_SCHEMA}, start_date date, actual int, {PROBABILITY_COL} double"
    )
    scored = result.toPandas()
    assert not scored.duplicated(KEY_COLUMNS).any()
    assert compute_rank_auc(scored.actual, scored[PROBABILITY_COL]) >= 0.6


def test_streaming_scores_predict_later_eta_shifts(spark, large_folder, quick_fits):
    result = streams.stream_shift_scoring(spark, large_folder)
    assert format_schema(result) == (
        "file_path string, departure_no int, ingestion_timestamp timestamp, stop_id string, trip_id string, "
        f"route_short_name string, estimateddeparture timestamp, {PROBABILITY_COL} double, eta_trust_score int"
    )
    scored = (
        result.toArrow()
        .to_pandas()
        .sort_values(["ingestion_timestamp", "estimateddeparture"])
    )
    final_eta = scored.groupby(list(GROUP_KEY)).estimateddeparture.transform("last")
    assert not scored.duplicated(["file_path", "departure_no"]).any()
    has_shifted = (final_eta - scored.estimateddeparture).abs() >= pd.Timedelta(
        minutes=3
    )
    assert compute_rank_auc(has_shifted, scored[PROBABILITY_COL]) >= 0.6


def test_predictions_are_null_without_earlier_trips_to_train_on(spark, warehouse):
    warehouse.replace(RAW, make_df(spark, RAW, make_stable_trip(4)))
    assert (
        training.forward_test(warehouse).scored.select(PROBABILITY_COL).collect()
        == [(None,)] * 3
    )
    assert (
        training.learn_correction(warehouse)
        .predicted.select("predicted_shift_minutes")
        .collect()
        == [(None,)] * 3
    )


def test_eta_correction_reduces_mse_on_later_trips(spark, large_folder):
    result = training.CorrectionReport(models.eta_correction_model(spark, large_folder))
    assert (
        format_schema(result.predicted)
        == f"{KEY_SCHEMA}, actual_shift_minutes double, predicted_shift_minutes double"
    )
    columns = ", ".join([*KEY_COLUMNS, "actual_shift_minutes"])
    expected = run_sql(
        large_folder,
        f"SELECT {columns} FROM ({LATEST_EXAMPLES_SQL}) WHERE abs(actual_shift_minutes) <= 60",
    )
    assert_same_rows(result.predicted.select(*expected.column_names), expected)

    predictions = result.predicted.toPandas()
    errors = result.errors.first()
    assert errors.corrected_mean_squared_error == pytest.approx(
        (
            (predictions.actual_shift_minutes - predictions.predicted_shift_minutes)
            ** 2
        ).mean()
    )
    assert (
        errors.corrected_mean_squared_error
        < (predictions.actual_shift_minutes**2).mean()
    )


def test_saved_model_scores_match_fitted_model(spark, trained, model_path):
    unscored = trained.scored.drop(PROBABILITY_COL, "prediction", "eta_trust_score")
    assert_same_rows(
        ConfidenceModel.load(spark, model_path).score(unscored), trained.scored
    )


def test_saved_model_reproduces_evaluation_without_refitting(
    spark, medium_folder, trained, model_path
):
    with mock.patch.object(ConfidenceModel, "fit", side_effect=AssertionError):
        result = training.evaluate_saved_model(
            create_warehouse_with_tables(spark, medium_folder, RAW), model_path
        )
    assert_same_rows(result.evaluation, trained.evaluation)


def test_batch_scoring_covers_full_history_and_matches_training_scores(
    spark, medium_folder, trained, fitted_already
):
    result = models.batch_shift_scoring(spark, medium_folder)
    timestamp_schema = "ingestion_timestamp timestamp, estimateddeparture timestamp"
    assert (
        format_schema(result)
        == f"source_table string, {KEY_SCHEMA}, {timestamp_schema}, actual int, {SCORE_SCHEMA}"
    )
    valid_rows_sql = f"""
        SELECT source_table, {", ".join(GROUP_KEY)}, ingestion_timestamp, estimateddeparture
        FROM (SELECT 'raw' AS source_table, * FROM {RAW}
              UNION ALL BY NAME SELECT 'legacy' AS source_table, * FROM {LEGACY_RAW})
        WHERE COLUMNS('^(stop_id|trip_id|route_short_name|scheduleddeparture|estimateddeparture)$') IS NOT NULL
          AND isfinite(minutestilldeparture)
    """
    expected = run_sql(medium_folder, valid_rows_sql)
    assert_same_rows(result.select(*expected.column_names), expected)
    assert (
        result.select("source_table", *KEY_COLUMNS).distinct().count()
        == expected.num_rows
    )

    compared_columns = [
        *KEY_COLUMNS,
        "actual",
        PROBABILITY_COL,
        "prediction",
        "eta_trust_score",
    ]
    labelled = result.where("source_table = 'raw' AND actual IS NOT NULL").select(
        *compared_columns
    )
    assert_same_rows(
        labelled,
        trained.scored.withColumnRenamed(LABEL_COL, "actual").select(*compared_columns),
    )


def test_score_history_is_idempotent_and_rejects_missing_model_or_columns(
    spark, warehouse, model_path, tmp_path
):
    warehouse.replace(
        "history",
        make_df(spark, RAW, make_stable_trip(2)).select(*examples.REQUIRED_COLUMNS),
    )
    for _ in range(2):
        scores = score_history(warehouse, model_path, "history")
        assert sorted(scores.select("snapshot_number", "actual").collect()) == [
            (1, None),
            (2, None),
        ]
    with pytest.raises(ModelNotFoundError):
        score_history(warehouse, str(tmp_path), "history")
    warehouse.replace("history", make_df(spark, RAW, []).drop("isrealtime"))
    with pytest.raises(MissingColumnsError):
        score_history(warehouse, model_path, "history")


def test_stream_scores_each_valid_departure_exactly_once(
    spark, warehouse, odd_folder, model_path
):
    replay_files(
        open_landing_folder(odd_folder).read(spark),
        lambda landing, stream_config: scoring.stream_shift_scores(
            landing, warehouse, stream_config, model_path
        ),
    )
    valid_rows_sql = f"""
        SELECT file_path, departure_no, stop_id, trip_id, route_short_name, estimateddeparture
        FROM ({load_sql_definition("landed_departures")})
        WHERE COLUMNS('^(stop_id|trip_id|route_short_name|scheduleddeparture|estimateddeparture)$') IS NOT NULL
          AND isfinite(minutestilldeparture)
    """
    scores = warehouse.read(scoring.SNAPSHOT_SCORES)
    expected = run_sql(odd_folder, valid_rows_sql)
    assert_same_rows(scores.select(*expected.column_names), expected)
    assert (
        scores.where(F.col(PROBABILITY_COL).between(0, 1)).count()
        == expected.num_rows
        > 0
    )


def test_stream_numbers_snapshots_by_fetch_time_among_those_received_so_far(
    warehouse, model_path, tmp_path
):
    def write_files_and_run_stream(*fetch_times: str) -> None:
        for fetch_time in fetch_times:
            file_name = fetch_time.replace(":", "") + ".json"
            write_landing_files(
                tmp_path / "landing",
                {
                    file_name: make_envelope(
                        at(fetch_time), [make_departure(at("12:20"))]
                    )
                },
            )
        landing = LandingFolder(str(tmp_path / "landing"))
        stream_config = StreamConfig(str(tmp_path / "checkpoint"))
        scoring.stream_shift_scores(
            landing, warehouse, stream_config, model_path
        ).awaitTermination()

    write_files_and_run_stream("11:56", "12:02")
    with stop_before_write(1):
        write_files_and_run_stream("11:58", "12:04")
    write_files_and_run_stream()
    snapshot_numbers = (
        warehouse.read(scoring.SNAPSHOT_SCORES)
        .select("file_path", "snapshot_number")
        .collect()
    )
    assert sorted(snapshot_numbers) == [
        ("1156.json", 1),
        ("1158.json", 2),
        ("1202.json", 2),
        ("1204.json", 4),
    ]
