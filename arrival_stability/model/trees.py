"""Shared helpers for the tree models: feature assembly and deterministic partitioning of training data."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.model.examples import EXAMPLE_KEY
from arrival_stability.model.features import ENCODED_FEATURES, FeatureEncoder
from arrival_stability.session import materialize

# Small inputs get a few small partitions, so that they still use several cores; large ones get many large ones.
_SMALL_PARTITION_ROWS = 10_000
_LARGE_PARTITION_ROWS = 500_000
_MIN_TRAINING_PARTITIONS = 8


def with_feature_vector(encoded: DataFrame) -> DataFrame:
    """Add the `features` vector. Category codes are treated as continuous, so stop cardinality is not limited."""
    return VectorAssembler(
        inputCols=list(ENCODED_FEATURES), outputCol="features"
    ).transform(encoded)


def validated_feature_columns() -> list[Column]:
    """Cast `ENCODED_FEATURES` to double. Null and NaN raise an error, as they belong on neither side of a split."""
    return [
        F.expr(
            f"coalesce(nanvl(double({name}), NULL), raise_error('{name} is null or NaN.')) AS {name}"
        )
        for name in ENCODED_FEATURES
    ]


def prepare_training_data(
    train_df: DataFrame, encoder: FeatureEncoder, target_col: str
) -> DataFrame:
    """Return the `ENCODED_FEATURES` and `label` of all training rows as doubles.

    Spark's tree learners subsample by partition and row position. Both depend only on the data here,
    so the same examples produce the same trees on any cluster.
    """
    row_count = train_df.count()
    num_partitions = max(
        min(math.ceil(row_count / _SMALL_PARTITION_ROWS), _MIN_TRAINING_PARTITIONS),
        math.ceil(row_count / _LARGE_PARTITION_ROWS),
        1,
    )
    partitioned = (
        encoder.transform(train_df)
        .repartition(num_partitions, *EXAMPLE_KEY)
        .sortWithinPartitions(*EXAMPLE_KEY)
    )
    return materialize(
        partitioned.select(
            *validated_feature_columns(),
            F.col(target_col).cast("double").alias("label"),
        )
    )


def assemble_training_vectors(prepared: DataFrame) -> DataFrame:
    """Convert the output of `prepare_training_data` to the `features` and `label` columns that MLlib expects."""
    return materialize(with_feature_vector(prepared).select("features", "label"))
