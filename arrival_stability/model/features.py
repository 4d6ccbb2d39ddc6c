"""Standardize numeric features and encode categorical features, fitted on the training set only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.operators.joins import broadcast_if_small
from arrival_stability.operators.ranking import with_global_rank
from arrival_stability.session import materialize, create_small_df

NUMERIC_FEATURES = (
    "time_to_departure_minutes",
    "current_offset_minutes",
    "minutes_till_departure",
    "is_real_time_flag",
    "hour_of_day",
    "day_of_week",
    "snapshot_number",
)
CATEGORY_CODE_COLUMNS = {"route_short_name": "route_code", "stop_id": "stop_code"}
FEATURES = (*NUMERIC_FEATURES, *CATEGORY_CODE_COLUMNS)
ENCODED_FEATURES = (
    *(f"z_{name}" for name in NUMERIC_FEATURES),
    *CATEGORY_CODE_COLUMNS.values(),
)
UNSEEN_CODE = -1

_SCALING_SCHEMA = "feature string, mean double, scale double"


@dataclass(frozen=True)
class FeatureEncoder:
    """Holds the mean and scale of each numeric feature and a code lookup table for each categorical feature.

    Codes are joined from lookup tables rather than held in a `StringIndexer`, which would collect and
    broadcast every stop ID.
    """

    scaling: Mapping[str, tuple[float | None, float]]
    codes: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureEncoder:
        """Fit the scaling statistics and category codes.

        The scale is the population standard deviation, or 1 for a constant feature. Codes start at 0 in sorted order.
        """
        statistics = train_df.selectExpr(
            *(
                f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 1D)) AS {name}"
                for name in NUMERIC_FEATURES
            )
        ).first()
        categories = materialize(train_df.select(*CATEGORY_CODE_COLUMNS).distinct())
        codes = {
            name: broadcast_if_small(_build_code_table(categories, name, code_col))
            for name, code_col in CATEGORY_CODE_COLUMNS.items()
        }
        return cls({name: tuple(statistics[name]) for name in NUMERIC_FEATURES}, codes)

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add the `ENCODED_FEATURES` columns."""
        scaled = {
            f"z_{name}": (F.col(name) - mean) / scale
            for name, (mean, scale) in self.scaling.items()
        }
        encoded = examples.withColumns(scaled)
        for name, table in self.codes.items():
            encoded = encoded.join(table, name, "left")
        return encoded.fillna(
            dict.fromkeys(CATEGORY_CODE_COLUMNS.values(), UNSEEN_CODE)
        )

    def save(self, path: str) -> None:
        for name, table in self.codes.items():
            table.write.parquet(f"{path}/codes_of_{name}")
        spark = next(iter(self.codes.values())).sparkSession
        scaling = create_small_df(
            spark,
            [(name, *stats) for name, stats in self.scaling.items()],
            _SCALING_SCHEMA,
        )
        scaling.write.parquet(f"{path}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        scaling = (
            spark.read.schema(_SCALING_SCHEMA).parquet(f"{path}/scaling").collect()
        )
        return cls(
            {row.feature: (row.mean, row.scale) for row in scaling},
            {
                name: broadcast_if_small(spark.read.parquet(f"{path}/codes_of_{name}"))
                for name in CATEGORY_CODE_COLUMNS
            },
        )


def _build_code_table(df: DataFrame, category_col: str, code_col: str) -> DataFrame:
    ranked = with_global_rank(df.select(category_col).distinct(), [category_col])
    return ranked.selectExpr(category_col, f"int(sort_rank - 1) AS {code_col}")
