"""Near-duplicate detection with SimHash, using a segment-popcount embedding for candidate generation.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment popcounts. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. A range join on the grid therefore finds every near-duplicate pair, and each
candidate is then verified exactly.

All joins use a sort-merge hint. Their inputs grow with the corpus but look small on disk, so Spark would otherwise
collect them on the driver for a broadcast, where they take many times their on-disk size.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.llm.components import connected_components
from arrival_stability.llm.corpus import (
    nest_rows,
    identity,
    stored,
    text_bytes,
    unnest_rows,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash, where a bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted. A text with
    fewer than `shingle_words` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return an expression that computes the `simhash` of the `text` column."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text_bytes())


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = 32
) -> DataFrame:
    """Return all (`low`, `high`) pairs of distinct `fingerprint` values within a Hamming distance of `max_distance`.

    The result may contain duplicate pairs.

    Any two points within the distance have a grid cell halfway between them, so each point is exploded to the cells
    within half the distance, and the cell is the join key. More segments give fewer points per cell but more cells
    per point: about 49 with 32 segments and a distance of 2. Use 16 or 8 segments for larger distances.

    Spark estimates the exploded rows to be as few as the points and would broadcast them, hence the merge hints.
    """
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("A fingerprint has 2, 4, 8, 16 or 32 segments.")
    width = 64 // segments
    popcounts = (
        f"shiftleft(bigint(bit_count({_bit_field_sql('fingerprint', shift, width)})), {shift})"
        for shift in range(0, 64, width)
    )
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cell", F.expr(" | ".join(popcounts)))
    )
    low_df = _explode_neighbor_cells(
        points, max_distance // 2, width
    ).withColumnRenamed("fingerprint", "low")
    high_df = _explode_neighbor_cells(
        points, (max_distance + 1) // 2, width
    ).withColumnRenamed("fingerprint", "high")
    candidates_df = low_df.hint("merge").join(high_df.hint("merge"), "cell")
    return candidates_df.filter(
        f"low < high AND bit_count(low ^ high) <= {max_distance}"
    ).drop("cell")


def _bit_field_sql(value: str, shift: int | str, width: int) -> str:
    return f"(shiftrightunsigned({value}, {shift}) & {2**width - 1}L)"


def _explode_neighbor_cells(points: DataFrame, radius: int, width: int) -> DataFrame:
    """Explode each point to one row per cell within `radius`. Cell coordinates are packed into a long."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, width) for step in (-1, 1)),
    ]
    moves_sql = ", ".join(
        f"struct({shift} AS shift, {step} AS step)" for shift, step in moves
    )
    coordinate_sql = _bit_field_sql("cell", "shift", width)
    for iteration in range(radius):
        points = (
            points.selectExpr("*", f"inline(array({moves_sql}))")
            .filter(f"{coordinate_sql} + step BETWEEN 0 AND {width}")
            .selectExpr(
                "fingerprint",
                f"cell ^ shiftleft({coordinate_sql} ^ ({coordinate_sql} + step), shift) AS cell",
            )
        )
        if iteration:
            points = points.distinct()
    return points


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return `doc_id`, `identity`, `fingerprint` and `group` per row. Exact duplicates collapse to a single point."""
    hashed_df = docs.select(
        "doc_id",
        identity().alias("identity"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    hashed_df = stored(hashed_df, "simhashes")
    components_df = connected_components(
        find_near_duplicate_pairs(hashed_df, max_distance, segments)
    )
    joined_df = hashed_df.join(
        components_df.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
    )
    return joined_df.select(
        *hashed_df.columns, F.coalesce("root", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = 32,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every input row, including duplicate rows.

    `component_id` is the smallest id in the row's connected component. Null and blank texts have a fingerprint of
    zero and are matched like any other. Rows with a null id still connect other rows, but `component_id` is null
    only if every id in the component is null. Other columns are ignored.
    """
    members_df = _assign_duplicate_groups(docs, shingle_words, max_distance, segments)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return members_df.join(
        stored(component_ids_df, "groups").hint("merge"), "group"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = 32,
) -> DataFrame:
    """Keep one unmodified row from each of the `near_duplicate_groups`: the one with the smallest id, nulls last."""
    members_df = _assign_duplicate_groups(docs, shingle_words, max_distance, segments)
    first_member = F.min(F.struct(F.isnull("doc_id"), "doc_id", "identity"))
    representatives_df = members_df.groupBy("group").agg(
        first_member["identity"].alias("identity")
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.isnull("row.text"))
    )
    distinct_df = (
        nest_rows(docs).withColumn("repeat_no", row_number).filter("repeat_no = 1")
    )
    return unnest_rows(
        distinct_df.join(representatives_df.hint("merge"), "identity", "left_semi")
    )
