"""Exact similarity search for passages with high-frequency min-hashes, using prefix filtering (Bayardo et al., 2007).

A match can lack only a few of a passage's shingles, so it must contain at least one from any slightly larger subset.
Each passage therefore probes with its rarest shingles. For a passage that only overlaps a common line, those shingles
are unique and no comparison is needed.

A probe only has to find matches that share no rarer shingle. Such matches can only remove words in the probe's span,
from the first to the last of the remaining shingles. Sources containing a shingle are compared in random buckets of
increasing size, and a probe is dropped once its whole span is covered. A passage with many matches is therefore
compared with only a few, while every word that any match would remove is still removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm import arrays
from arrival_stability.llm.corpus import seniority, stored
from arrival_stability.llm.likeness import SimilarityConfig, sliding_distinct_counts
from arrival_stability.llm.words import WordSequence
from arrival_stability.operators.joins import broadcast_if_small
from arrival_stability.session import create_small_df

# Text is shuffled in pieces of at most this many overlapping passages.
PASSAGES_PER_PIECE = 128
BUCKET_GROWTH_FACTOR = 8
EPSILON = 1e-9

PIECES_TYPE = "array<struct<start long, text binary, open array<long>>>"
SHINGLE_SCHEMA = "piece long, uses long, position int, key long, size int"
PROBE_SCHEMA = (
    "target long, start long, end long, key long, uses long, smallest int, largest int"
)
MATCH_SCHEMA = "target long, identity long, start long, end long, source_doc_id long"


def extract_pieces(
    likeness: SimilarityConfig,
    words: WordSequence,
    is_source: np.ndarray,
    is_unresolved: np.ndarray,
) -> pa.Array:
    """Return, for each text, the pieces covering the passages that start at words flagged in `is_source`.

    Each piece has its `start` word offset, its `text`, and the relative offsets of its unresolved passages (`open`).
    """
    starts = np.flatnonzero(is_source)
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    run_starts = np.flatnonzero(arrays.changes(rows, starts - np.arange(len(starts))))
    offsets = (
        arrays.expand_runs(np.diff(run_starts, append=len(starts)))[1]
        % PASSAGES_PER_PIECE
    )
    is_first = offsets == 0
    unresolved_mask = is_unresolved[starts]
    first_starts = starts[is_first]
    last_starts = starts[np.roll(is_first, -1)]
    pieces = arrays.struct_array(
        start=first_starts - words.bounds[rows[is_first]],
        text=arrays.extract_byte_ranges(
            words.data,
            words.starts[first_starts],
            words.ends[last_starts + likeness.passage_words - 1],
        ),
        open=arrays.list_array(
            np.cumsum(is_first)[unresolved_mask] - 1,
            pa.array(offsets[unresolved_mask]),
            len(first_starts),
        ),
    )
    return arrays.list_array(rows[is_first], pieces, len(words.bounds) - 1)


def search(
    pieces: DataFrame, likeness: SimilarityConfig, known_spans: DataFrame | None = None
) -> DataFrame:
    """Find unresolved passages similar to any passage in a piece of an earlier document (`doc_id`, `identity`).

    Each match has `identity`, `start`, `end` and `source_doc_id`, and spans the first to the last shingle shared with
    the source. Overlapping matches may be merged. Words in `known_spans` (`identity`, `start`, `end`) may be skipped.
    """
    pieces = pieces.withColumn(
        "document", F.struct(seniority().alias("seniority"), "identity", "doc_id")
    )
    # Deduplicate identical pieces into one source. Count it twice so its shingles are still treated as recurring.
    capped_count = F.least(F.count("*"), F.lit(2)).alias("uses")
    sources = pieces.groupBy("text").agg(
        F.min("document").alias("holder"), capped_count
    )
    sources = stored(sources.withColumn("source", F.xxhash64("text")), "sources")
    targets = pieces.filter(F.size("open") > 0).withColumn(
        "target", F.xxhash64("identity", "start")
    )

    postings = _explode_shingles(sources, "source", likeness)
    probes = _build_probes(targets, postings, likeness)
    if known_spans is not None:
        target_spans = targets.select(
            "target", "identity", F.col("start").alias("origin")
        ).join(known_spans, "identity")
        max_piece_words = PASSAGES_PER_PIECE + likeness.passage_words
        probes = _filter_unresolved_probes(
            probes,
            target_spans.filter(f"end > origin AND start < origin + {max_piece_words}"),
        )
    probes = stored(probes, "probes")
    matches = create_small_df(pieces.sparkSession, [], MATCH_SCHEMA)
    if probes.isEmpty():
        return matches.drop("target")
    candidates = _find_candidate_sources(probes, postings, sources)
    excerpts = sources.select(
        "source",
        F.col("text").alias("excerpt"),
        F.col("holder.doc_id").alias("source_doc_id"),
    )
    # Each bucket shuffles only the probes and texts it may compare. Only frequent shingles reach the later buckets.
    max_frequencies = probes.groupBy("target").agg(F.max("uses").alias("uses"))
    targets = stored(
        targets.drop("document").join(max_frequencies, "target"), "compared"
    )
    source_buckets = candidates.groupBy("source").agg(
        F.collect_set("lot").alias("lots")
    )
    excerpts = stored(excerpts.join(source_buckets, "source"), "compared")
    for (bucket_id,) in sorted(candidates.select("lot").distinct().collect()):
        bucket = candidates.filter(F.col("lot") == bucket_id)
        reaches_bucket = F.col("uses") >= BUCKET_GROWTH_FACTOR**bucket_id
        pending_probes = (
            _filter_unresolved_probes(probes.filter(reaches_bucket), matches)
            .drop("start", "end")
            .distinct()
        )
        pairs = (
            pending_probes.join(bucket, ["key", "size"])
            .filter("holder < document")
            .select("target", "source")
            .distinct()
        )
        bucket_excerpts = excerpts.filter(F.array_contains("lots", bucket_id)).drop(
            "lots"
        )
        text_pairs = pairs.join(
            targets.filter(reaches_bucket).drop("uses"), "target"
        ).join(bucket_excerpts, "source")
        matches = matches.union(
            stored(
                text_pairs.mapInArrow(
                    partial(_verify_candidates, likeness), MATCH_SCHEMA
                ),
                "alike",
            )
        )
    return matches.drop("target")


def _filter_unresolved_probes(probes: DataFrame, covered_spans: DataFrame) -> DataFrame:
    """Keep the probes whose span (`start` to `end`) is not contained in any covered span of the same `target`."""
    covered_spans = covered_spans.select("target", "start", "end").toDF(
        "cut_target", "cut_start", "cut_end"
    )
    return probes.join(
        covered_spans,
        F.expr("target = cut_target AND cut_start <= start AND end <= cut_end"),
        "left_anti",
    )


def _explode_shingles(
    pieces: DataFrame, id_col: str, likeness: SimilarityConfig
) -> DataFrame:
    """Return one row per shingle, with `size` as the minimum distinct shingle count of any passage containing it."""
    piece_texts = pieces.select(F.col(id_col).alias("piece"), "uses", "text")
    return piece_texts.mapInArrow(
        partial(_emit_shingles, likeness), SHINGLE_SCHEMA
    ).withColumnRenamed("piece", id_col)


def _build_probes(
    targets: DataFrame, postings: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the prefix-filter shingles of each unresolved passage, with one row per possible `size` of a match."""
    shingle_counts = postings.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.min("size").alias("smallest")
    )
    target_shingles = _explode_shingles(
        targets.withColumn("uses", F.lit(1).cast("long")), "target", likeness
    ).drop("uses", "size")
    recurring = (
        target_shingles.join(
            stored(shingle_counts.filter("uses > 1"), "shingles"), "key"
        )
        .groupBy("target")
        .agg(F.collect_set(F.struct("position", "uses", "smallest")).alias("recurring"))
        .filter(F.size("recurring") >= likeness.similarity * likeness.width - EPSILON)
    )
    candidate_targets = targets.select(
        "target", "document", "start", "text", "open"
    ).join(recurring, "target")
    schema = f"{PROBE_SCHEMA}, document {candidate_targets.schema['document'].dataType.simpleString()}"
    probes = candidate_targets.mapInArrow(partial(_emit_probes, likeness), schema)
    return probes.withColumn("size", F.explode(F.sequence("smallest", "largest"))).drop(
        "smallest", "largest"
    )


def _find_candidate_sources(
    probes: DataFrame, postings: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find sources that contain a probed shingle and precede a probing document.

    The sources are split into a logarithmic number of buckets (`lot`).
    """
    probe_keys = broadcast_if_small(
        probes.groupBy("key", "size", "uses").agg(F.max("document").alias("latest"))
    )
    candidates = postings.select("source", "key", "size").join(
        probe_keys, ["key", "size"]
    )
    candidates = candidates.join(sources.select("source", "holder"), "source").filter(
        "holder < latest"
    )
    bucket_id = F.floor(
        F.log(float(BUCKET_GROWTH_FACTOR), F.pmod("source", "uses") + 1)
    ).alias("lot")
    return stored(
        candidates.select("key", "size", "source", "holder", bucket_id), "holders"
    )


def _emit_shingles(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = likeness.width
    for batch in arrays.chunks(batches):
        words = WordSequence(batch["text"])
        lengths = np.diff(words.bounds) - likeness.shingle_words + 1
        rows, positions = arrays.expand_runs(lengths)
        keys = words.shingles(likeness.shingle_words)[words.bounds[rows] + positions]
        distinct_counts = sliding_distinct_counts(
            keys, np.arange(len(keys)), width, len(keys)
        )
        repetitive_starts = np.flatnonzero(
            (distinct_counts < width) & (positions + width <= lengths[rows])
        )
        sizes = np.full(len(keys), width, np.int32)
        for offset in range(width):
            sizes[repetitive_starts + offset] = np.minimum(
                sizes[repetitive_starts + offset], distinct_counts[repetitive_starts]
            )
        yield pa.record_batch(
            {
                "piece": batch["piece"].take(rows),
                "uses": batch["uses"].take(rows),
                "position": positions.astype(np.int32),
                "key": keys.view(np.int64),
                "size": sizes,
            }
        )


def max_partner_sizes(passages: np.ndarray, threshold: float) -> np.ndarray:
    """For each value in the sorted rows, return the maximum size of a similar set sharing no earlier value, or 0."""
    is_new = np.diff(passages, prepend=-1) > 0
    sizes = is_new.sum(axis=1, keepdims=True)
    max_overlaps = sizes - np.cumsum(is_new, axis=1) + 1
    max_sizes = (
        (max_overlaps / threshold + EPSILON).astype(np.int64) + max_overlaps - sizes
    )
    return np.where(is_new & (max_sizes >= max_overlaps), max_sizes, 0)


def _emit_probes(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = likeness.width
    for batch in arrays.chunks(batches, arrays.CHUNK_BYTES // 8):
        words = WordSequence(batch["text"])
        keys = words.shingles(likeness.shingle_words).view(np.int64)
        rows, recurring = arrays.flatten_lists(batch["recurring"])
        positions = words.bounds[rows] + recurring.field("position").to_numpy()
        frequencies = np.zeros(len(keys), np.int64)
        min_sizes = np.zeros(len(keys), np.int32)
        frequencies[positions], min_sizes[positions] = (
            recurring.field("uses").to_numpy(),
            recurring.field("smallest").to_numpy(),
        )

        order = np.lexsort([keys, frequencies])
        is_new = arrays.changes(keys[order])
        ranks = (np.cumsum(is_new) - 1)[np.argsort(order)]
        position_by_rank = order[is_new]

        rows, passage_offsets = arrays.flatten_lists(batch["open"])
        starts = words.bounds[rows] + passage_offsets.to_numpy()
        recurring_counts = arrays.sliding_sums(frequencies > 0, width)[starts]
        candidates = np.flatnonzero(
            recurring_counts >= likeness.similarity * width - EPSILON
        )
        window_ranks = sliding_window_view(ranks, width)[starts[candidates]]
        offsets = np.argsort(window_ranks)
        sorted_ranks = np.take_along_axis(window_ranks, offsets, axis=1)
        min_offsets, max_offsets = (
            ufunc.accumulate(offsets[:, ::-1], axis=1)[:, ::-1]
            for ufunc in (np.minimum, np.maximum)
        )
        max_sizes = max_partner_sizes(sorted_ranks, likeness.similarity)
        positions = position_by_rank[sorted_ranks]
        is_probe = (frequencies[positions] > 0) & (max_sizes >= min_sizes[positions])
        passage_indices = candidates[np.nonzero(is_probe)[0]]
        positions = positions[is_probe]
        doc_offsets = (
            batch["start"].to_numpy()[rows[passage_indices]]
            + passage_offsets.to_numpy()[passage_indices]
        )
        yield pa.record_batch(
            {
                "target": batch["target"].take(rows[passage_indices]),
                "start": doc_offsets + min_offsets[is_probe],
                "end": doc_offsets + max_offsets[is_probe] + likeness.shingle_words,
                "key": keys[positions],
                "uses": frequencies[positions],
                "smallest": min_sizes[positions],
                "largest": np.minimum(max_sizes[is_probe], width).astype(np.int32),
                "document": batch["document"].take(rows[passage_indices]),
            }
        )


def _verify_candidates(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches):
        target_shingles, source_shingles = (
            _shingles_by_text(batch[name], likeness.shingle_words)
            for name in ("text", "excerpt")
        )
        unresolved_starts = (starts.values.to_numpy() for starts in batch["open"])
        matched_spans = list(
            map(
                partial(alike_passages, likeness),
                target_shingles,
                unresolved_starts,
                source_shingles,
            )
        )
        rows, _ = arrays.expand_runs(
            np.array([spans.shape[1] for spans in matched_spans])
        )
        rows, starts, ends = arrays.merge_ranges(
            rows, *np.concatenate(matched_spans, axis=1)
        )
        doc_offsets = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "target": batch["target"].take(rows),
                "identity": batch["identity"].take(rows),
                "start": doc_offsets + starts,
                "end": doc_offsets + ends,
                "source_doc_id": batch["source_doc_id"].take(rows),
            }
        )


def _shingles_by_text(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = WordSequence(texts)
    shingles = words.shingles(shingle_words)
    return [
        shingles[start : end - shingle_words + 1]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


def alike_passages(
    likeness: SimilarityConfig, ones: np.ndarray, starts: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Return the word spans that the passages of `ones` at `starts` share with Jaccard-similar passages of `others`."""
    vocabulary, codes = np.unique(np.concatenate([ones, others]), return_inverse=True)
    passages = sliding_window_view(codes, likeness.width)
    passages = np.concatenate([passages[starts], passages[len(ones) :]])
    membership = np.zeros((len(passages), len(vocabulary)))
    np.put_along_axis(membership, passages, 1, axis=1)
    target_sets, source_sets = np.split(membership, [len(starts)])
    overlaps = target_sets @ source_sets.T
    similarities = overlaps / (
        target_sets.sum(axis=1, keepdims=True) + source_sets.sum(axis=1) - overlaps
    )

    is_match = similarities >= likeness.similarity
    matched = np.flatnonzero(is_match.any(axis=1))
    is_shared = np.take_along_axis(
        is_match[matched] @ source_sets > 0, passages[matched], axis=1
    )
    left_trim = is_shared.argmax(axis=1)
    right_trim = is_shared[:, ::-1].argmax(axis=1)
    return starts[matched] + np.stack([left_trim, likeness.passage_words - right_trim])
