"""Pack document pieces into training sequences using non-negative least squares.

Spark builds a histogram of piece lengths and ranks the pieces. A packing plan computed from the histogram alone maps
ranks to sequences, and each task looks up its own pieces in that plan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.llm.corpus import stored, unnest_rows
from arrival_stability.llm.packing_plan import MAX_DEPTH, PackingPlan
from arrival_stability.llm.tokens import TOKEN_ID_BYTES
from arrival_stability.operators.ranking import with_global_rank

DEFAULT_SEQUENCE_LENGTH = 2048


def pack_sequences(
    pieces_df: DataFrame, window: int = DEFAULT_SEQUENCE_LENGTH, depth: int = MAX_DEPTH
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset`, both zero-based and contiguous.

    Only `doc_id`, `start` and `length` are read, and lengths must be between 1 and `window`. Other columns, such as
    the token IDs, are materialized once and joined to the final assignments. Pieces that tie on those three columns
    are all assigned, in unspecified order. Empty input gives empty output. `depth` is the maximum number of pieces
    in a least-squares strategy; residual pieces are packed greedily with no depth limit.
    """
    piece_id = F.monotonically_increasing_id().alias("piece")
    indexed_df = stored(
        pieces_df.select(piece_id, F.struct("*").alias("row")), "pieces"
    )
    lengths_df = indexed_df.select("piece", "row.length", "row.doc_id", "row.start")
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    histogram = dict(lengths_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}."
        )
    first_ranks, first_sequences, pieces_per_sequence = (
        np.array(PackingPlan(histogram, window, depth).runs, np.int64).reshape(-1, 3).T
    )

    @F.arrow_udf("long")
    def lookup_sequence_id(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        runs = np.searchsorted(first_ranks, ranks, side="right") - 1
        return pa.array(
            first_sequences[runs]
            + (ranks - first_ranks[runs]) // pieces_per_sequence[runs]
        )

    ranked_df = with_global_rank(
        lengths_df, [F.desc("length"), "doc_id", "start"], "rank"
    )
    assigned_df = ranked_df.withColumn(
        "sequence_id", lookup_sequence_id(F.col("rank") - 1)
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    )
    offsets_df = assigned_df.select(
        "piece", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )
    return unnest_rows(
        indexed_df.join(offsets_df, "piece"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def sequences(
    packed_df: DataFrame, window: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its unpadded `tokens` count, its pieces' `offsets` and `doc_ids`, and its `ids`.

    The token IDs are padded to `window`, unless the token count is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(window)
        .cast("int")
    )
    return grouped_df.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.rpad(
            ids,
            padded_length * TOKEN_ID_BYTES,
            F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
        ).alias("ids"),
    )
