"""Remove near-duplicate passages across documents using compact windows (based on Peng, Wang and Deng, 2023).

For a given hash function, the Cartesian tree over a text's shingle hashes groups all its passages by min-hash: a node
represents the passages that lie within its subtree and contain its shingle. Each such compact window is one row,
regardless of how many passages it covers. Two passages with similarity `s` share each min-hash with probability `s`.

1. Windows with the same min-hash form a class. Each window is linked to the first window of its class and to its
   predecessor, which finds both copies of one original and chains of revisions without an all-pairs comparison.
2. The linked windows of two documents are joined on their intervals. Ranges where enough hashes overlap become
   candidates.
3. Each candidate is verified against the earlier text using the exact Jaccard similarity of their shingles. This
   checks its minimum-length passages and all longer ones, up to the whole candidate.
4. In a crowded class (more than two windows), the links may miss the true source. Minimum-length passages in these
   classes that are not already fully removed go through an exact search against all the others (see
   `crowded_passages`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrival_stability.llm import arrays, crowded_passages
from arrival_stability.llm.corpus import (
    nest_rows,
    identity,
    seniority,
    stored,
    text_bytes,
    unnest_rows,
)
from arrival_stability.llm.likeness import (
    SimilarityConfig,
    find_similar_spans,
    sliding_jaccard,
)
from arrival_stability.llm.recurring import (
    classify_keys_in_batch,
    filter_duplicate_keys,
)
from arrival_stability.llm.words import WordSequence

# Larger classes are salted into partitions (lanes) of about this many windows, each sorted separately.
WINDOWS_PER_LANE = 1_000
# Candidates are fetched from a source document in batches of about this many words.
WORDS_PER_REQUEST = 2_000

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Invertible multiplicative hash: the multiplier scrambles a 32-bit position and its modular inverse restores it.
HASH_MULTIPLIER = np.uint64(0x9E3779B1)
HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B1, -1, 1 << 32))

REQUEST_SCHEMA = "identity long, passages array<struct<target long, start long, end long, shift long>>"
EXCERPT_SCHEMA = "identity long, source_doc_id long, start long, excerpt binary"
VERIFICATION_SCHEMA = f"repeats array<struct<start long, end long, source_doc_id long>>, pieces {crowded_passages.PIECES_TYPE}"
REMOVAL_SCHEMA = "kept binary, spans array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove from each row's `text` the passages that are near-duplicates of a passage in an earlier document.

    `spans` lists the removed ranges (`start`, `end`) as word offsets into the original text, and `source_doc_ids`
    lists earlier documents that contain the passages. Words are split on ASCII whitespace and compared ignoring
    ASCII case. A longer passage is removed entirely if it matches as a whole; otherwise only its matching parts are
    removed. Duplicates within a document are kept. Texts with no matches, including null and short ones, are unchanged.

    Documents are ordered by ascending ID with nulls first, and different texts with the same ID are ordered by hash.
    Rows with the same ID and text count as one document and all get the same result. Other columns pass through.
    """
    if likeness.width < 1 or not 1 <= likeness.min_shared <= likeness.hashes:
        raise ValueError(
            "A passage needs a whole shingle, and 1 to `hashes` shared min-hashes."
        )
    texts_df = docs.select(
        seniority().alias("seniority"),
        identity().alias("identity"),
        text_bytes().alias("text"),
    )
    schema = "key long, seniority long, identity long, place long, role byte"
    windows_df = stored(
        filter_duplicate_keys(
            texts_df.mapInArrow(partial(_emit_windows, likeness), schema)
        ),
        "windows",
    )
    verified_df = stored(
        _with_verified_duplicates(
            docs, _with_class_size_and_source(windows_df), likeness
        ),
        "checked",
    )
    linked_matches_df = verified_df.select("identity", F.inline("repeats"))
    crowded_matches_df = crowded_passages.search(
        verified_df.select("doc_id", "identity", F.inline("pieces")),
        likeness,
        linked_matches_df,
    )
    duplicate_span = F.struct("start", "end", "source_doc_id")
    duplicates_df = (
        linked_matches_df.unionByName(crowded_matches_df)
        .groupBy("identity")
        .agg(F.collect_set(duplicate_span).alias("repeats"))
    )

    affected_text = F.when(F.isnotnull("repeats"), text_bytes("row.text")).otherwise(
        F.lit(b"")
    )
    removal_result = F.arrow_udf(_remove_duplicate_spans, REMOVAL_SCHEMA)(
        affected_text, "repeats"
    )
    return unnest_rows(
        nest_rows(docs)
        .join(duplicates_df, "identity", "left")
        .withColumn("cut", removal_result),
        text=F.when(F.isnotnull("repeats"), F.col("cut.kept").cast("string")).otherwise(
            F.col("row.text")
        ),
        spans=F.col("cut.spans"),
        source_doc_ids=F.sort_array(
            F.array_distinct(F.coalesce("repeats.source_doc_id", F.array()))
        ),
    )


def _with_class_size_and_source(windows_df: DataFrame) -> DataFrame:
    """Add the `size` of each window's class, and the first window of that class as its source."""
    first_window = F.min(F.struct("seniority", "identity", "place"))
    classes_df = windows_df.groupBy("key").agg(
        first_window["identity"].alias("source"),
        first_window["place"].alias("source_place"),
        F.count("*").alias("size"),
    )
    return windows_df.join(stored(classes_df, "classes"), "key")


def _with_verified_duplicates(
    docs: DataFrame, windows_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return documents with the `repeats` verified from their links and the text `pieces` in crowded classes."""
    requests_df = (
        _build_candidate_links(windows_df)
        .groupBy("identity")
        .agg(F.collect_set(F.struct("place", "source", "source_place")).alias("links"))
        .mapInArrow(partial(_merge_candidate_intervals, likeness), REQUEST_SCHEMA)
    )
    # Materializing frees the window and link shuffle files before the texts are shuffled, so both are never on disk.
    requests_df = stored(requests_df, "requests").hint("merge")
    window_flags = F.expr(
        "struct(place, identity <> source AS is_later, size > 2 AS is_crowded)"
    )
    flags_df = windows_df.groupBy("identity").agg(
        F.collect_set(window_flags).alias("marks")
    )
    crowded_df = stored(
        flags_df.where(F.array_contains("marks.is_crowded", True)), "crowded"
    )

    @F.arrow_udf(VERIFICATION_SCHEMA)
    def verify_batch(
        texts: pa.Array, excerpt_lists: pa.Array, flag_lists: pa.Array
    ) -> pa.Array:
        excerpt_rows, excerpts = arrays.flatten_lists(excerpt_lists)
        excerpt_bytes = np.bincount(
            excerpt_rows, pc.binary_length(excerpts.field("excerpt")), len(texts)
        )
        slices = arrays.iter_slices_by_size(
            pc.binary_length(texts).to_numpy() + excerpt_bytes.astype(np.int64)
        )
        return pa.concat_arrays(
            [
                _verify_candidates(
                    likeness, texts[rows], excerpt_lists[rows], flag_lists[rows]
                )
                for rows in slices
            ]
        )

    # Both joins read the same columns, so Spark reuses a single shuffle of the corpus.
    texts_df = docs.select(
        identity().alias("identity"),
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    excerpts_df = (
        texts_df.join(requests_df, "identity")
        .mapInArrow(partial(_fetch_excerpts, likeness), EXCERPT_SCHEMA)
        .groupBy("identity")
        .agg(
            F.collect_set(F.struct("source_doc_id", "start", "excerpt")).alias("offers")
        )
    )
    return (
        texts_df.join(excerpts_df, "identity", "left")
        .join(crowded_df, "identity", "left")
        .where("offers IS NOT NULL OR marks IS NOT NULL")
        .withColumn("result", verify_batch("text", "offers", "marks"))
        .select("doc_id", "identity", "result.*")
    )


def _build_candidate_links(windows_df: DataFrame) -> DataFrame:
    """Pair each window's `identity` and `place` with those of earlier source windows in the same class."""
    later_df = windows_df.where("identity <> source")
    salted_key = F.xxhash64(
        "key", F.pmod("identity", F.ceil(F.col("size") / WINDOWS_PER_LANE))
    )
    source_struct = F.struct(
        F.col("identity").alias("source"), F.col("place").alias("source_place")
    )
    previous_window = F.lag(source_struct).over(
        Window.partitionBy(salted_key).orderBy("seniority", "identity", "place")
    )
    sources = F.inline(F.array(F.struct("source", "source_place"), "before"))
    return (
        later_df.withColumn("before", previous_window)
        .select("identity", "place", sources)
        .where("identity <> source")
    )


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return (range index, low, centre, high) for each Cartesian tree node that spans at least `width` positions.

    The centre has the smallest hash in [low, high). There is one tree per range, and all are built level by level.
    Ties are broken by hashed position so that repetitive text does not produce a deep tree. Ranges must be sorted
    and non-overlapping.
    """
    origins = np.concatenate([[0], starts])
    positions = np.arange(len(hashes)) - np.repeat(
        origins, np.diff(origins, append=len(hashes))
    )
    ranks = np.append(
        hashes & ~LOW_32_BITS_MASK
        | positions.view(np.uint64) * HASH_MULTIPLIER & LOW_32_BITS_MASK,
        np.uint64(0),
    )
    nodes = [np.zeros((4, 0), np.int64)]
    range_ids = np.arange(len(starts))
    lows = starts
    highs = ends
    while (is_wide := highs - lows >= width).any():
        range_ids = range_ids[is_wide]
        lows = lows[is_wide]
        highs = highs[is_wide]
        min_ranks = np.minimum.reduceat(
            ranks[: highs[-1] + 1], arrays.interleave(lows, highs)
        )[::2]
        centres = starts[range_ids] + (
            min_ranks * HASH_MULTIPLIER_INVERSE & LOW_32_BITS_MASK
        ).view(np.int64)
        nodes.append(np.stack([range_ids, lows, centres, highs]))
        range_ids = range_ids.repeat(2)
        lows = arrays.interleave(lows, centres + 1)
        highs = arrays.interleave(centres, highs)
    return np.concatenate(nodes, axis=1)


def _encode_window_position(
    likeness: SimilarityConfig, number: int, centres: np.ndarray, *bounds: np.ndarray
) -> np.ndarray:
    """Pack a window's centre, first and last passage start, and hash function index (`number`) into one integer."""
    firsts, lasts = bounds
    return (
        (centres * likeness.width + centres - firsts) * likeness.width + centres - lasts
    ) * likeness.hashes + number


def _decode_window_position(
    likeness: SimilarityConfig, encoded: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = encoded.to_numpy() // likeness.hashes
    width = likeness.width
    centres = packed // width**2
    return centres, centres - packed // width % width, centres - packed % width


def _emit_windows(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = likeness.width
    for batch in arrays.chunks(batches):
        words = WordSequence(batch["text"])
        shingles = words.shingles(likeness.shingle_words)
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - likeness.shingle_words + 1
        for hash_index, salt in enumerate(
            arrays.generate_salts(likeness.hashes, likeness.seed)
        ):
            hashes = arrays.mix64(shingles + salt)
            rows, *nodes = compact_windows(hashes, starts, ends, width)
            keys = hashes[nodes[1]].view(np.int64)
            lows, centres, highs = nodes - starts[rows]
            firsts = np.maximum(lows, centres - width + 1)
            lasts = np.minimum(centres, highs - width)
            yield pa.record_batch(
                {
                    "key": keys,
                    "seniority": batch["seniority"].take(rows),
                    "identity": batch["identity"].take(rows),
                    "place": _encode_window_position(
                        likeness, hash_index, centres, firsts, lasts
                    ),
                    "role": classify_keys_in_batch(keys),
                }
            )


def _merge_candidate_intervals(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per source, the candidate word ranges of its targets and each range's shift in words to the source."""
    for batch in batches:
        rows, links = arrays.flatten_lists(batch["links"])
        centres, firsts, lasts = _decode_window_position(likeness, links.field("place"))
        shifts = (
            _decode_window_position(likeness, links.field("source_place"))[0] - centres
        )
        sources = links.field("source").to_numpy()

        order = np.lexsort([shifts, rows, sources])
        pair_offsets = np.cumsum(arrays.changes(sources[order], rows[order])) << 32
        selected = order[
            has_min_overlap_depth(
                pair_offsets + firsts[order],
                pair_offsets + lasts[order],
                likeness.min_shared,
            )
        ]
        is_new_alignment = arrays.changes(
            sources[selected], rows[selected], shifts[selected]
        )
        alignments, starts, ends = arrays.merge_ranges(
            np.cumsum(is_new_alignment) - 1,
            firsts[selected],
            lasts[selected] + likeness.passage_words,
        )
        first_links = selected[is_new_alignment][alignments]
        targets = batch["identity"].take(rows[first_links])
        is_new_request = arrays.changes(sources[first_links])
        passages = arrays.struct_array(
            target=targets, start=starts, end=ends, shift=shifts[first_links]
        )
        is_new_request |= arrays.changes(rows[first_links]) & arrays.changes(
            np.cumsum(ends - starts) // WORDS_PER_REQUEST
        )
        requests = arrays.list_array(
            np.cumsum(is_new_request) - 1, passages, is_new_request.sum()
        )
        yield pa.record_batch(
            {"identity": sources[first_links[is_new_request]], "passages": requests}
        )


def has_min_overlap_depth(
    firsts: np.ndarray, lasts: np.ndarray, depth: int
) -> np.ndarray:
    """Return whether each closed interval contains a point covered by at least `depth` of the intervals."""
    overlap_starts = np.sort(firsts)[depth - 1 :]
    overlap_ends = np.sort(lasts)[: len(overlap_starts)]
    is_overlap = overlap_starts <= overlap_ends
    next_overlap = np.searchsorted(overlap_ends[is_overlap], firsts)
    return (
        np.append(overlap_starts[is_overlap], np.iinfo(np.int64).max)[next_overlap]
        <= lasts
    )


def _fetch_excerpts(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the source excerpt aligned with each candidate, clipped to the bounds of the source text."""
    for batch in arrays.chunks(batches):
        is_new_source = arrays.changes(batch["identity"].to_numpy())
        words = WordSequence(batch["text"].filter(is_new_source))
        rows, passages = arrays.flatten_lists(batch["passages"])
        text_indices = (np.cumsum(is_new_source) - 1)[rows]
        offsets = words.bounds[text_indices] + passages.field("shift").to_numpy()
        starts = np.maximum(
            passages.field("start").to_numpy() + offsets, words.bounds[text_indices]
        )
        ends = np.minimum(
            passages.field("end").to_numpy() + offsets, words.bounds[text_indices + 1]
        )
        has_min_length = ends - starts >= likeness.passage_words
        yield pa.record_batch(
            {
                "identity": passages.field("target").filter(has_min_length),
                "source_doc_id": batch["doc_id"].take(rows[has_min_length]),
                "start": (starts - offsets)[has_min_length],
                "excerpt": arrays.extract_byte_ranges(
                    words.data,
                    words.starts[starts[has_min_length]],
                    words.ends[ends[has_min_length] - 1],
                ),
            }
        )


def _verify_candidates(
    likeness: SimilarityConfig,
    texts: pa.Array,
    excerpt_lists: pa.Array,
    flag_lists: pa.Array,
) -> pa.Array:
    words = WordSequence(texts)
    duplicates = _verified(likeness, words, excerpt_lists)
    rows, starts, ends = _merge_duplicate_spans(duplicates)
    num_words = len(words.starts)
    min_length = likeness.passage_words
    is_removed = arrays.count_range_coverage(
        words.bounds[rows] + starts,
        words.bounds[rows] + ends,
        num_words + min_length - 1,
    )
    is_fully_removed = arrays.sliding_sums(is_removed, min_length) == min_length

    rows, flags = arrays.flatten_lists(flag_lists)
    _, firsts, lasts = (
        _decode_window_position(likeness, flags.field("place")) + words.bounds[rows]
    )
    is_later, is_crowded = (
        flags.field(name).to_numpy(zero_copy_only=False)
        for name in ("is_later", "is_crowded")
    )

    def find_crowded_starts(window_mask: np.ndarray) -> np.ndarray:
        """Return a mask of passage starts covered by at least `min_shared` selected windows, including a crowded one."""
        shared_counts, crowded_counts = (
            arrays.count_range_coverage(firsts[mask], lasts[mask] + 1, num_words)
            for mask in (window_mask, window_mask & is_crowded)
        )
        return (shared_counts >= likeness.min_shared) & (crowded_counts > 0)

    is_source = find_crowded_starts(np.ones_like(is_later))
    is_unresolved = find_crowded_starts(is_later) & ~is_fully_removed
    return arrays.struct_array(
        repeats=duplicates,
        pieces=crowded_passages.extract_pieces(
            likeness, words, is_source, is_unresolved
        ),
    )


def _verified(
    likeness: SimilarityConfig, words: WordSequence, excerpt_lists: pa.Array
) -> pa.Array:
    excerpt_rows, excerpts = arrays.flatten_lists(excerpt_lists)
    excerpt_words = WordSequence(excerpts.field("excerpt"))
    shingle_counts = np.diff(excerpt_words.bounds) - likeness.shingle_words + 1
    excerpt_ids, positions = arrays.expand_runs(shingle_counts)
    target_positions = excerpts.field("start").to_numpy()[excerpt_ids] + positions
    target_shingles = words.shingles(likeness.shingle_words)[
        words.bounds[excerpt_rows[excerpt_ids]] + target_positions
    ]
    source_shingles = excerpt_words.shingles(likeness.shingle_words)[
        excerpt_words.bounds[excerpt_ids] + positions
    ]

    is_full_passage = positions + likeness.width <= shingle_counts[excerpt_ids]
    match_starts = np.flatnonzero(
        is_full_passage
        & (
            sliding_jaccard(target_shingles, source_shingles, likeness.width)
            >= likeness.similarity
        )
    )
    verified_ids, lows, highs = arrays.merge_ranges(
        excerpt_ids[match_starts], match_starts, match_starts + likeness.width
    )

    # A match extends a few words past the copied text, so trim each span to start and end on a source shingle.
    salts = excerpt_ids.view(np.uint64) * arrays.GOLDEN_RATIO_64
    common = np.flatnonzero(
        pd.Index(target_shingles + salts).isin(source_shingles + salts)
    )
    firsts = common[np.searchsorted(common, lows)]
    lasts = common[np.searchsorted(common, highs) - 1]

    # A longer passage may still match where edits are too close together for any minimum-length passage to match.
    longer_spans = _find_longer_passages(
        likeness,
        target_shingles,
        source_shingles,
        excerpt_ids,
        arrays.count_range_coverage(firsts, lasts + 1, len(target_shingles)),
    )
    bounds = np.concatenate([[firsts, lasts], longer_spans], axis=1)
    verified_ids, firsts, lasts = arrays.merge_ranges(excerpt_ids[bounds[0]], *bounds)
    duplicates = arrays.struct_array(
        start=target_positions[firsts],
        end=target_positions[lasts] + likeness.shingle_words,
        source_doc_id=excerpts.field("source_doc_id").take(verified_ids),
    )
    return arrays.list_array(excerpt_rows[verified_ids], duplicates, len(excerpt_lists))


def _find_longer_passages(
    likeness: SimilarityConfig,
    target_shingles: np.ndarray,
    source_shingles: np.ndarray,
    excerpt_ids: np.ndarray,
    is_removed: np.ndarray,
) -> np.ndarray:
    """Return the first and last shingle of similar passages of any length, in candidates where more could be removed."""
    match_positions = np.flatnonzero(target_shingles == source_shingles)
    is_first = arrays.changes(excerpt_ids[match_positions])
    lows = match_positions[is_first]
    highs = match_positions[np.roll(is_first, -1)] + 1
    cumulative_retained = arrays.sizes_to_offsets(is_removed == 0)
    is_unresolved = (highs - lows >= likeness.width) & (
        cumulative_retained[highs] > cumulative_retained[lows]
    )
    spans = [
        (low + first, low + last)
        for low, high in zip(lows[is_unresolved], highs[is_unresolved])
        for first, last in find_similar_spans(
            likeness, target_shingles[low:high], source_shingles[low:high]
        )
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _merge_duplicate_spans(repeat_lists: pa.Array) -> tuple[np.ndarray, ...]:
    rows, duplicates = arrays.flatten_lists(repeat_lists)
    return arrays.merge_ranges(
        rows, duplicates.field("start").to_numpy(), duplicates.field("end").to_numpy()
    )


def _remove_duplicate_spans(texts: pa.Array, repeat_lists: pa.Array) -> pa.Array:
    words, (rows, starts, ends) = WordSequence(texts), _merge_duplicate_spans(
        repeat_lists
    )
    text_offsets = words.text_starts[rows]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.bounds[rows] + ends
    ]
    byte_starts = words.starts[words.bounds[rows] + starts] - text_offsets
    byte_ends = np.minimum(next_word_starts, words.text_starts[rows + 1]) - text_offsets
    return arrays.struct_array(
        kept=arrays.remove_byte_ranges(texts, rows, byte_starts, byte_ends),
        spans=arrays.list_array(
            rows, arrays.struct_array(start=starts, end=ends), len(texts)
        ),
    )
