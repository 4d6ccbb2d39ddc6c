"""Benchmark decontamination: find exact and edited copies of benchmark items in documents.

The benchmark is indexed in blocks of bounded size, and each block is broadcast and matched against all documents.
Every item-sized text window that could be within the edit threshold of an item is embedded and looked up by
locality-sensitive hash keys (see `cgk`). Each candidate is then verified by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm import arrays, cgk
from arrival_stability.llm.corpus import (
    nest_rows,
    identity,
    stored,
    unnest_rows,
    sanitize_text,
)
from arrival_stability.llm.words import split_normalized_words
from arrival_stability.operators.joins import broadcast_if_small

MATCHES_TYPE = "array<struct<item_id long, distance long, end_word long>>"
# The prefilter stores one byte per bigram hash, with a bit set for each item-length bucket that contains the bigram.
PREFILTER_BITS = 22
NUM_LENGTH_BUCKETS = 8


class SearchConfig(NamedTuple):
    """Search settings. An item matches a passage within an edit distance of `max_edit_share` times its word count.

    `recall` is the target recall at that maximum distance. Recall is higher for copies with fewer edits, and exact
    copies are always found. About `block_bytes` of the benchmark are indexed at a time.
    """

    max_edit_share: float = 0.2
    recall: float = 0.98
    block_bytes: int = 2 << 20
    seed: int = 0


class IndexBlock(NamedTuple):
    """A block of benchmark items and their index. `keys` is sorted, and `key_items` maps each key to its item."""

    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    allowances: np.ndarray
    salts: np.ndarray
    keys: np.ndarray
    key_items: np.ndarray


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a `matches` column listing the benchmark items (`item_id`, `text`) found in each text, sorted by item.

    A match has the `item_id`, the minimum word-level edit `distance`, and the `end_word` of that passage. Case and
    ASCII punctuation are ignored. Texts and items that are null or have no words never match, and an empty benchmark
    yields empty lists. Duplicate rows are each searched, and duplicate items are reported once. An existing `matches`
    column is overwritten.
    """
    if not 0 <= config.max_edit_share < 1:
        raise ValueError("max_edit_share must be at least 0 and less than 1.")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = -(
        -(items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
        // config.block_bytes
    )
    if num_blocks <= 1:
        return docs.withColumn("matches", F.sort_array(_match_block(items, config)))

    # Run one pass per block so that no executor holds more than one block in memory.
    items = stored(items, "benchmark")
    block_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_matches = []
    for block_id in range(num_blocks):
        match = F.explode(_match_block(items.where(block_id_col == block_id), config))
        block_matches.append(
            stored(
                docs.select(identity().alias("identity"), match.alias("match")),
                "matches",
            )
        )
    matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("identity")
        .agg(F.collect_set("match").alias("matches"))
    )
    joined = nest_rows(docs).join(broadcast_if_small(matches), "identity", "left")
    return unnest_rows(joined, matches=F.sort_array(F.coalesce("matches", F.array())))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    annotated = with_benchmark_matches(
        docs.select("text", F.struct("*").alias("original")), benchmark, config
    )
    return annotated.where(F.size("matches") == 0).select("original.*")


def _match_block(items: DataFrame, config: SearchConfig) -> Column:
    """Build an expression that matches one block of items against the `text` column."""
    block = build_item_index(items.toArrow(), config)
    if block is None:
        return F.array().cast(MATCHES_TYPE)
    broadcast_block = items.sparkSession.sparkContext.broadcast(tuple(block))

    @F.arrow_udf(MATCHES_TYPE)
    def find_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(IndexBlock(*broadcast_block.value))
        for texts in batches:
            row_slices = arrays.iter_row_slices(texts, 2 * arrays.CHUNK_BYTES)
            yield pa.concat_arrays(
                [matcher.matches(texts[row_slice]) for row_slice in row_slices]
            )

    return find_items(sanitize_text())


def build_item_index(items: pa.Table, config: SearchConfig) -> IndexBlock | None:
    """Index the items that contain at least one word, or return None if there are none."""
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words = split_normalized_words(items["text"].combine_chunks())
    has_words = np.diff(words.bounds) > 0
    if not has_words.any():
        return None
    hashes = words.hashes()
    bounds = np.unique(words.bounds)
    sequences = np.split(hashes, bounds[1:-1])
    max_edits = (np.diff(bounds) * config.max_edit_share + 1e-9).astype(np.int64)
    salts = arrays.generate_salts(
        cgk.estimate_repetitions(sequences, max_edits, config.recall, config.seed),
        config.seed,
    )
    keys = cgk.compute_sequence_keys(sequences, salts).ravel()
    order = np.argsort(keys)
    item_ids = items["item_id"].combine_chunks().filter(has_words)
    return IndexBlock(
        item_ids,
        hashes,
        bounds,
        max_edits,
        salts,
        keys[order],
        (order % len(sequences)).astype(np.int32),
    )


class BenchmarkMatcher:
    """Searches texts for the benchmark items in one index block."""

    def __init__(self, block: IndexBlock):
        self._block = block
        self._lengths = np.diff(block.bounds)
        self._key_bounds = np.append(
            np.flatnonzero(arrays.changes(block.keys)), len(block.keys)
        )
        self._keys = pd.Index(block.keys[self._key_bounds[:-1]])
        self._sizes = sorted(
            set(zip(self._lengths.tolist(), block.allowances.tolist()))
        )
        self._screen = np.zeros(1 << PREFILTER_BITS, np.uint8)
        bucket_bits = (
            (1 << self._lengths % NUM_LENGTH_BUCKETS)
            .astype(np.uint8)
            .repeat(self._lengths)
        )
        np.bitwise_or.at(
            self._screen, _bigram_hash_slots(block.words), bucket_bits[:-1]
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        items, starts = self._candidates(hashes, *self._possible_windows(hashes))
        verified = np.array(
            list(self._verified(hashes, words.bounds, items, starts)), np.int64
        ).reshape(-1, 4)
        verified = verified[np.lexsort(verified.T[::-1])]
        rows, items, distances, ends = verified[
            arrays.changes(verified[:, 0], verified[:, 1])
        ].T.copy()
        best_matches = arrays.struct_array(
            item_id=self._block.item_ids.take(items), distance=distances, end_word=ends
        )
        return arrays.list_array(rows, best_matches, len(texts))

    def _possible_windows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each item-sized window, pruning those that provably match no item.

        An edit changes at most two bigrams, so a matching window shares all its other bigrams with items of its length.
        """
        bigram_masks = np.pad(
            self._screen[_bigram_hash_slots(hashes)], (1, self._lengths.max())
        )
        prefix_sums_by_bucket = [
            np.cumsum(bigram_masks >> bit & 1, dtype=np.int32)
            for bit in range(NUM_LENGTH_BUCKETS)
        ]
        windows = []
        for length, max_edits in self._sizes:
            prefix_sums = prefix_sums_by_bucket[length % NUM_LENGTH_BUCKETS]
            hit_counts = (
                prefix_sums[length - 1 :][: len(hashes)] - prefix_sums[: len(hashes)]
            )
            windows.append(
                np.flatnonzero(hit_counts >= length - 1 - 2 * max_edits) << 32 | length
            )
        return np.divmod(np.sort(np.concatenate(windows)), 1 << 32)

    def _candidates(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the item index and window start of each pair that shares an LSH key in at least one repetition."""
        pairs = np.zeros(0, np.int64)
        for salts in self._block.salts.reshape(-1, cgk.REPETITIONS_PER_BATCH):
            hits = [pairs]
            for chunk, keys in cgk.iter_window_keys(hashes, starts, lengths, salts):
                buckets = self._keys.get_indexer(keys.ravel())
                probes = np.flatnonzero(buckets >= 0)
                bucket_starts = self._key_bounds[buckets[probes]]
                probe_indices, offsets = arrays.expand_runs(
                    self._key_bounds[buckets[probes] + 1] - bucket_starts
                )
                items = self._block.key_items[
                    bucket_starts[probe_indices] + offsets
                ].astype(np.int64)
                hits.append(
                    np.unique(
                        items << 32
                        | starts[chunk][probes[probe_indices] % keys.shape[1]]
                    )
                )
            pairs = np.unique(np.concatenate(hits))
        return np.divmod(pairs, 1 << 32)

    def _verified(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, distance, end) for each verified match. Nearby windows are merged before alignment."""
        block = self._block
        rows = np.searchsorted(bounds, starts, side="right") - 1
        lows = np.maximum(starts - block.allowances[items], bounds[rows])
        highs = np.minimum(
            starts + self._lengths[items] + block.allowances[items], bounds[rows + 1]
        )
        is_new = arrays.changes(items, rows)
        pair_ids, lows, highs = arrays.merge_ranges(np.cumsum(is_new) - 1, lows, highs)
        for item, row, low, high in zip(
            items[is_new][pair_ids], rows[is_new][pair_ids], lows, highs
        ):
            item_words = block.words[block.bounds[item] : block.bounds[item + 1]]
            distance, end = cgk.find_best_alignment(
                item_words.tolist(), hashes[low:high].tolist()
            )
            if distance <= block.allowances[item]:
                yield row, item, distance, low + end - bounds[row]


def _bigram_hash_slots(word_hashes: np.ndarray) -> np.ndarray:
    return (
        (word_hashes[:-1] * arrays.GOLDEN_RATIO_64 + word_hashes[1:])
        >> np.uint64(64 - PREFILTER_BITS)
    ).view(np.int64)
