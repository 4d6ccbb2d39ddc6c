"""CGK embedding index for edit-distance search over word sequences (Chakraborty, Goldenberg and Koucky, 2016).

The embedding is a random walk: each step emits the current word, and a hash bit of the step and the word decides
whether to advance. Walks over similar sequences diverge at an edit and soon resynchronise, so a small edit distance
becomes a small Hamming distance. Sampling a few steps of the embedding then gives a locality-sensitive hash (LSH)
key, and the index repeats this with new hash functions and samples until it reaches its target recall.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from arrival_stability.llm import arrays

SAMPLED_STEPS = 4
REPETITIONS_PER_BATCH = 8
NUM_SIMULATED_COPIES = 1000
MAX_REPETITIONS = 4096
# Maximum number of steps, across all walks, held in memory at once.
STEPS_PER_BATCH = 1_000_000


def iter_window_keys(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, salts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches of windows as (slice, LSH keys), with one row of keys per salt (repetition). `starts` must be sorted.

    A walk takes two steps per word on average, so a window of `n` words is sampled within `2 n` steps. A walk
    emits zeros once it passes the end of its window. Windows with the same start share a walk.
    """
    if not len(starts):
        return
    walk_ids = np.cumsum(arrays.changes(starts)) - 1
    walks_per_batch = max(STEPS_PER_BATCH // (2 * int(lengths.max()) * len(salts)), 1)
    boundaries = [
        *np.flatnonzero(arrays.changes(walk_ids // walks_per_batch)).tolist(),
        len(starts),
    ]
    fractions = (
        np.stack(
            [arrays.generate_salts(SAMPLED_STEPS, int(salt)) for salt in salts], axis=1
        )
        / 2.0**64
    )
    for batch in map(slice, boundaries, boundaries[1:]):
        batch_starts = starts[batch]
        batch_lengths = lengths[batch]
        batch_walk_ids = walk_ids[batch] - walk_ids[batch.start]
        walk_offsets = _compute_random_walks(
            words,
            batch_starts[arrays.changes(batch_walk_ids)],
            2 * int(batch_lengths.max()),
            salts,
        )
        flat_walk_indices = (
            np.arange(len(salts))[:, None] * walk_offsets.shape[2] + batch_walk_ids
        )
        keys = salts[:, None] + batch_lengths.astype(np.uint64)
        for sample_index, fraction in enumerate(fractions):
            # Take one sample from each quarter of the walk so that the samples fall on different words.
            steps = np.outer(
                (sample_index + fraction) * 2 / SAMPLED_STEPS, batch_lengths
            ).astype(np.int64)
            offsets = walk_offsets.take(
                steps * walk_offsets[0].size + flat_walk_indices
            )
            keys *= arrays.GOLDEN_RATIO_64
            keys += words.take(batch_starts + offsets, mode="clip") * (
                offsets < batch_lengths
            )
        yield batch, keys


def _compute_random_walks(
    words: np.ndarray, starts: np.ndarray, num_steps: int, salts: np.ndarray
) -> np.ndarray:
    """Return each walk's word offset from its start, indexed by step, repetition and start."""
    hash_multipliers = arrays.mix64(
        arrays.generate_salts(num_steps, 0)[:, None] + salts
    )[:, :, None] | np.uint64(1)
    walk_offsets = np.zeros((num_steps, len(salts), len(starts)), np.int32)
    for step in range(num_steps - 1):
        current_words = words.take(starts + walk_offsets[step], mode="clip")
        np.add(
            walk_offsets[step],
            (current_words * hash_multipliers[step]).view(np.int64) < 0,
            out=walk_offsets[step + 1],
        )
    return walk_offsets


def compute_sequence_keys(
    sequences: Sequence[np.ndarray], salts: np.ndarray
) -> np.ndarray:
    """Compute the LSH keys of whole sequences, with one row per salt. Sequences must be non-empty."""
    lengths = np.array([len(sequence) for sequence in sequences])
    batches = iter_window_keys(
        np.concatenate(sequences), arrays.sizes_to_offsets(lengths)[:-1], lengths, salts
    )
    return np.concatenate([keys for _, keys in batches], axis=1)


def estimate_repetitions(
    sequences: Sequence[np.ndarray], max_edits: np.ndarray, recall: float, seed: int
) -> int:
    """Estimate the repetitions needed to reach `recall` by simulating copies with `max_edits` random edits each."""
    rng = np.random.default_rng(seed)
    sample_indices = rng.integers(len(sequences), size=NUM_SIMULATED_COPIES)
    originals = [sequences[index] for index in sample_indices]
    copies = [
        _apply_random_edits(sequences[index], max_edits[index], rng)
        for index in sample_indices
    ]
    is_found = np.zeros(NUM_SIMULATED_COPIES, bool)
    for repetitions in range(
        REPETITIONS_PER_BATCH, MAX_REPETITIONS + 1, REPETITIONS_PER_BATCH
    ):
        salts = arrays.generate_salts(repetitions, seed)[-REPETITIONS_PER_BATCH:]
        is_found |= (
            compute_sequence_keys(originals, salts)
            == compute_sequence_keys(copies, salts)
        ).any(axis=0)
        if is_found.mean() >= recall:
            return repetitions
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions do not reach a recall of {recall}. Allow fewer edits."
    )


def _apply_random_edits(
    sequence: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random substitutions, insertions and deletions, padded or truncated to the original length."""
    words = sequence.tolist()
    random_words = rng.integers(1, 2**64, 2 * num_edits, np.uint64).tolist()
    for num_removed, num_added in rng.choice([(1, 1), (0, 1), (1, 0)], num_edits):
        position = rng.integers(len(words))
        words[position : position + num_removed] = [random_words.pop()] * num_added
    return np.array((words + random_words)[: len(sequence)], np.uint64)


def find_best_alignment(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and its end offset (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
