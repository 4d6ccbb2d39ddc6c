"""Queries that run each operator over its full input table, read from a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.llm import (
    decontamination,
    html_text,
    packing,
    passages,
    sharding,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
    warc,
)
from arrival_stability.llm.corpus import stored, text_bytes
from arrival_stability.session import new_scratch_path
from arrival_stability.sources.dataset import read_table

NUM_SHARDS = 16
NUM_FOLDS = 5
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# DuckDB reference query for the expected output of `archived_pages`.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, last_page_id, NULL) AS refers_to
FROM (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page_id,
           payload_bytes >= 1000 AND page_id < last_page_id AS is_revisit
    FROM pages
)
"""


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default of 64 MB suits narrow rows. With text columns, its buffers use hundreds of megabytes off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "8m")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for model evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and the path of the element that contains it."""
    pages_df = html_text.extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages_df.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier passages from each document, and report the removed spans and their sources."""
    return passages.remove_repeated_passages(_read_documents(spark, folder)).select(
        "doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        _total_span_length("spans").alias("n_removed_words"),
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
        "source_doc_ids",
        "text",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    pieces_df = tokens.tokenize_into_pieces(
        _read_documents(spark, folder), packing.DEFAULT_SEQUENCE_LENGTH
    )
    return packing.pack_sequences(
        pieces_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list their records. Sizes and digests come from the payloads read back."""
    warc_path = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), warc_path)
    records_df = warc.read_warc(spark, warc_path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    resolved_df = warc.resolve_revisits(
        stored(records_df, "records"), ["payload_bytes", "payload_digest"]
    )
    return resolved_df.drop("record_id", "refers_to_record")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards of nearly equal byte size. `slot` is its position within the shard."""
    docs_df = _read_documents(spark, folder)
    slot_map = sharding.rebalance(
        docs_df, new_scratch_path(spark, "slot-map"), NUM_SHARDS
    )
    summary_cols = {"size": sharding.record_size(), "text_crc32": F.crc32(text_bytes())}
    assigned_df = (
        sharding.assign_shards(docs_df, slot_map).withColumns(summary_cols).drop("text")
    )
    return sharding.with_shard_position(stored(assigned_df, "shards"), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remaining text."""
    return suffix_dedup.remove_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using models trained without the labels of the held-out fold."""
    docs_df = _read_documents(spark, folder)
    scored_df = toxicity.with_toxicity(
        docs_df, toxicity.fit(docs_df, read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "log_ratio"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID among its near-duplicates."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, their IDs, and the minimum edit distance."""
    matches_df = decontamination.with_benchmark_matches(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.distance").alias("min_edit_distance"),
    )
