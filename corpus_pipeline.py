"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of exported tables, and processes the full
output of the previous stage. All stages but the last preserve the input schema, including extra columns. Every stage
accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.llm import (
    decontamination,
    packing,
    passages,
    simhash,
    tokens,
    toxicity,
)
from arrival_stability.llm.corpus import stored, unnest_rows
from arrival_stability.llm.queries import limit_arrow_batches, read_training_labels
from arrival_stability.sources.dataset import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    limit_arrow_batches(spark)
    model = toxicity.fit(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Duplicate rows share a group, as do all null and blank texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of passages in earlier documents, and drop any document left blank as a result.

    `n_chars` is recomputed for modified documents. All other documents are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )
    deduped_df = passages.remove_repeated_passages(nested_df).withColumnRenamed(
        "original", "row"
    )
    is_modified = F.size("spans") > 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.when(is_modified, text_length).otherwise(
            F.col("row.n_chars")
        )
    # Filter with explode: a predicate would be pushed below the projection, making Spark verify every passage twice.
    row_filter = F.explode(
        F.when(~is_modified | F.col("text").rlike(r"\S"), F.array(F.lit(True)))
    )
    return unnest_rows(deduped_df.select("*", row_filter), **updated_columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2048-token sequence."""
    return packing.pack_sequences(
        tokens.tokenize_into_pieces(docs, packing.DEFAULT_SEQUENCE_LENGTH).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
