"""Tests of the ranking, quantile, timeline and join operators against plain Python results on generated rows."""

from __future__ import annotations

import math
from datetime import timedelta
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrival_stability.operators.joins import broadcast_if_small, semi_join
from arrival_stability.operators.quantiles import (
    BUCKET_WIDTH,
    nearest_rank,
    value_counts,
    find_values_at_ranks,
)
from arrival_stability.operators.ranking import with_global_rank
from arrival_stability.operators.timeline import join_as_of, with_sequence
from arrival_stability.session import create_small_df
from tests.builders import at, records
from tests.comparison import physical_plan

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

KEYS = st.sampled_from(["hot", "hot", "hot", "cold", ""])
TIMES = st.integers(0, 30).map(
    lambda steps: at("22:00") + timedelta(minutes=20 * steps)
)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(KEYS | st.none(), st.integers(-3 * BUCKET_WIDTH, 3 * BUCKET_WIDTH)),
        min_size=30,
    )
)
def test_quantiles_match_nearest_rank_values(spark, rows):
    percents = (1, 50, 90, 100)
    counts_df = value_counts(
        create_small_df(spark, rows, "key string, number long"),
        ["key"],
        F.col("number"),
    )
    result_df = find_values_at_ranks(
        counts_df,
        ["key"],
        {f"p{percent}": nearest_rank(percent) for percent in percents},
    )

    expected = {}
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        quantiles = [
            values[math.ceil(Fraction(percent * len(values), 100)) - 1]
            for percent in percents
        ]
        expected[key] = (len(values), sum(values), *quantiles)
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


@hypothesis_settings
@given(
    st.dictionaries(
        st.tuples(KEYS | st.none(), TIMES, st.integers(0, 3)),
        st.integers(1, 4),
        min_size=20,
    )
)
def test_sequence_numbers_continue_across_slices(spark, weights):
    rows = [(*row, weight) for row, weight in weights.items()]
    df = create_small_df(
        spark, rows, "key string, time timestamp, value int, weight int"
    )
    numbered_rows = records(
        with_sequence(df, ["key"], "time", "value", weight="weight")
    )

    assert len(numbered_rows) == len(rows)
    for row in numbered_rows:
        group = sorted(other[1:] for other in rows if other[0] == row["key"])
        assert row["row_no"] == sum(
            other[2] for other in group if other[:2] <= (row["time"], row["value"])
        )
        assert (row["row_count"], row["final_value"]) == (
            sum(other[2] for other in group),
            group[-1][1],
        )


@hypothesis_settings
@given(
    st.lists(st.tuples(KEYS, TIMES), min_size=20),
    st.sets(st.tuples(KEYS, TIMES), min_size=4, max_size=10),
)
def test_as_of_join_matches_latest_version_at_or_before_event_time(
    spark, events, versions
):
    joined_df = join_as_of(
        create_small_df(spark, events, "key string, time timestamp"),
        create_small_df(spark, versions, "key string, since timestamp"),
        "key",
        "time",
        "since",
    )
    expected = [
        (
            key,
            time,
            max(
                (
                    since
                    for version_key, since in versions
                    if version_key == key and since <= time
                ),
                default=None,
            ),
        )
        for key, time in sorted(events)
    ]
    assert [
        tuple(row.values()) for row in records(joined_df, "key", "time")
    ] == expected


def test_global_rank_is_contiguous_and_spreads_skewed_ties_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers_df = session.range(9_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 4500, id) AS number"
    )

    rows = (
        with_global_rank(numbers_df, [F.desc("number")])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert [row.sort_rank for row in rows] == list(range(1, 9_001))
    assert [row.number for row in rows] == sorted(
        (row.number for row in numbers_df.collect()), reverse=True
    )
    assert len({row.task for row in rows if row.number == 4500}) >= 3


def test_sequence_spreads_duplicates_of_one_timestamp_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(6_000, numPartitions=6).selectExpr(
        "if(id < 5990, 'hot', NULL) AS key",
        "timestamp_seconds(0) AS time",
        "if(id = 7, 9, 1) AS value",
    )

    numbered_df = with_sequence(skewed_df, ["key"], "time", "value", max_slice_rows=100)
    result_pdf = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("row_no")
    )

    hot_key_pdf = result_pdf[result_pdf.key == "hot"]
    null_key_pdf = result_pdf[result_pdf.key.isna()]
    assert (list(hot_key_pdf.row_no), list(null_key_pdf.row_no)) == (
        list(range(1, 5_991)),
        list(range(1, 11)),
    )
    assert (
        hot_key_pdf.value.iloc[-1],
        set(hot_key_pdf.final_value),
        set(hot_key_pdf.row_count),
    ) == (9, {9}, {5_990})
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3


def test_lookup_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(1_000)
    keys_df = session.range(0, 1_000, 10)
    for limit_bytes, strategy in (
        (10_000, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ):
        joined_df = semi_join(df, broadcast_if_small(keys_df, limit_bytes))
        assert joined_df.count() == 100
        assert strategy in physical_plan(joined_df)
