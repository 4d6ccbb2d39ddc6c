"""Find rows with duplicate keys in a single shuffle, without skew from hot keys.

The task that produces the rows compares keys within each batch and assigns each row a role. Only one row per key and
batch needs to be co-partitioned with rows from other batches. The rest are known duplicates and are salted across
partitions. A retried task must assign the same roles, so its input order must be deterministic, as it is when
reading a materialized table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALONE, DELEGATE, FOLLOWER = 0, 1, 2


def classify_keys_in_batch(keys: np.ndarray) -> np.ndarray:
    """Label each key as unique in the batch (`ALONE`), the first of several (`DELEGATE`) or a later one (`FOLLOWER`)."""
    codes, _ = pd.factorize(keys)
    roles = np.where(np.bincount(codes)[codes] > 1, DELEGATE, ALONE).astype(np.int8)
    roles[1:][codes[1:] <= np.maximum.accumulate(codes)[:-1]] = FOLLOWER
    return roles


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep the rows whose key occurs more than once. Requires `key`, `identity` and `role` columns."""
    partition_key = F.when(
        F.col("role") == FOLLOWER, F.xxhash64("key", "identity")
    ).otherwise(F.col("key"))
    counted_df = df.withColumn(
        "met", F.count("*").over(Window.partitionBy(partition_key))
    )
    return counted_df.where((F.col("role") != ALONE) | (F.col("met") > 1)).drop(
        "role", "met"
    )
