"""Toxic and ordinary (non-toxic) Kneser-Ney bigram models with shared backoff counts.

Each word is one token, or two (stem and suffix) if it is longer than `STEM_BYTES`, so an unseen inflection still
contributes through its stem.

Independently fitted models differ by chance on every rare n-gram, and that noise masks the few informative ones.
Instead, an n-gram's counts are pooled and split between the classes in the ratio that its tokens predict. The
observed class counts are used only to the extent that they deviate significantly from that prediction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from arrival_stability.llm import arrays
from arrival_stability.llm.words import hash_ranges, split_normalized_words

STEM_BYTES = 5
TOKEN_BITS = 31
# Reserved context IDs: one for unigrams, which have no context, and one for the start of a text.
NO_CONTEXT, START = 0, 1
# Observed class counts are used if their odds deviate by more than this factor, with at least this G statistic.
# The margin filters out differences that only reflect the mix of languages and topics in the training examples.
ODDS_MARGIN = 3.0
SIGNIFICANCE_THRESHOLD = 8.0


class NgramCounts(NamedTuple):
    """N-gram keys with their counts in the toxic examples and in all examples."""

    keys: np.ndarray
    toxic: np.ndarray
    total: np.ndarray


class LogProbTables(NamedTuple):
    """Log-probability tables with one column for the ordinary model and one for the toxic model.

    `unigram` and `backoff` have one row per token, plus a final row for out-of-vocabulary tokens.
    """

    tokens: np.ndarray
    unigram: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    bigram: np.ndarray


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, preceding token and token for every token in the texts. Tokens are hashes."""
    words = split_normalized_words(texts)
    stem_ends = np.minimum(words.starts + STEM_BYTES, words.ends)
    has_suffix = stem_ends < words.ends
    offsets = arrays.sizes_to_offsets(1 + has_suffix)
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[offsets[:-1]] = hash_ranges(words.data, words.starts, stem_ends)
    hashes[offsets[:-1][has_suffix] + 1] = ~hash_ranges(
        words.data, stem_ends[has_suffix], words.ends[has_suffix]
    )
    tokens = np.maximum(
        (hashes >> np.uint64(64 - TOKEN_BITS)).view(np.int64), START + 1
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets[words.bounds]))
    return rows, np.where(arrays.changes(rows), START, np.roll(tokens, 1)), tokens


def estimate_log_probs(
    tokens: NgramCounts,
    continuation_counts: np.ndarray,
    context_totals: np.ndarray,
    bigrams: NgramCounts,
    *,
    bigram_types: int,
    toxic_share: float,
    discount: float,
) -> LogProbTables:
    """Estimate interpolated Kneser-Ney log-probabilities for both classes.

    For each token, `continuation_counts` holds its number of distinct predecessors and `context_totals` the total
    count of the bigrams that start with it. These and `bigram_types` cover all bigrams, so the probability mass of
    pruned n-grams goes to the backoff.
    """
    token_shares = _token_toxic_shares(tokens, toxic_share)
    unigram_counts = np.maximum(continuation_counts - discount, 1 - discount)
    unigram = _split_counts_by_class(
        np.append(unigram_counts, max(bigram_types - unigram_counts.sum(), 1)),
        token_shares,
    )
    unigram /= unigram.sum(axis=0)

    vocab = pd.Index(tokens.keys)
    contexts, next_tokens = (
        vocab.get_indexer(part) for part in np.divmod(bigrams.keys, 1 << TOKEN_BITS)
    )
    in_vocab = (contexts >= 0) & (next_tokens >= 0)
    contexts, next_tokens, bigrams = (
        contexts[in_vocab],
        next_tokens[in_vocab],
        NgramCounts(*(part[in_vocab] for part in bigrams)),
    )
    expected = _expected_toxic_share(
        token_shares[contexts], token_shares[next_tokens], toxic_share
    )
    discounted = _split_counts_by_class(
        bigrams.total - discount, _shrunk_toxic_share(bigrams, expected)
    )

    bigram_mass = np.stack(
        [np.bincount(contexts, column, len(unigram)) for column in discounted.T], axis=1
    )
    backoff_mass = _split_counts_by_class(
        np.maximum(np.append(context_totals, 0) - bigram_mass.sum(axis=1), discount),
        token_shares,
    )
    backoff = backoff_mass / (bigram_mass + backoff_mass)
    bigram = (
        discounted / (bigram_mass + backoff_mass)[contexts]
        + backoff[contexts] * unigram[next_tokens]
    )
    return LogProbTables(
        tokens.keys,
        _to_log_probs(unigram),
        _to_log_probs(backoff),
        bigrams.keys,
        _to_log_probs(bigram),
    )


def is_significant(
    ngrams: NgramCounts, tokens: NgramCounts, toxic_share: float
) -> np.ndarray:
    """Return whether each n-gram's class counts deviate significantly from what its tokens predict.

    A token missing from `tokens` is treated as neutral.
    """
    vocab = pd.Index(tokens.keys)
    shares = _token_toxic_shares(tokens, toxic_share)
    context_shares, next_shares = (
        shares[vocab.get_indexer(part)]
        for part in np.divmod(ngrams.keys, 1 << TOKEN_BITS)
    )
    return (
        _observed_share_and_g_statistic(
            ngrams, _expected_toxic_share(context_shares, next_shares, toxic_share)
        )[1]
        > SIGNIFICANCE_THRESHOLD
    )


def _token_toxic_shares(tokens: NgramCounts, toxic_share: float) -> np.ndarray:
    return np.append(
        _shrunk_toxic_share(tokens, np.full(len(tokens.keys), toxic_share)), toxic_share
    )


def _expected_toxic_share(
    context_shares: np.ndarray, next_shares: np.ndarray, toxic_share: float
) -> np.ndarray:
    odds = _odds(context_shares) * _odds(next_shares) / _odds(toxic_share)
    return odds / (1 + odds)


def _observed_share_and_g_statistic(
    counts: NgramCounts, expected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's smoothed toxic share and its G statistic against the expected share."""
    observed = (counts.toxic + expected / 2) / (counts.total + 0.5)
    null_odds = np.clip(
        _odds(observed), _odds(expected) / ODDS_MARGIN, _odds(expected) * ODDS_MARGIN
    )
    null_share = null_odds / (1 + null_odds)
    toxic_log_ratio = np.log(observed / null_share)
    ordinary_log_ratio = np.log1p(-observed) - np.log1p(-null_share)
    return observed, 2 * (
        counts.toxic * toxic_log_ratio
        + (counts.total - counts.toxic) * ordinary_log_ratio
    )


def _shrunk_toxic_share(counts: NgramCounts, expected: np.ndarray) -> np.ndarray:
    """Shrink each n-gram's toxic share towards the expected share, fully unless the difference is significant."""
    observed, g_statistic = _observed_share_and_g_statistic(counts, expected)
    weight = (
        1
        - (SIGNIFICANCE_THRESHOLD / np.maximum(g_statistic, SIGNIFICANCE_THRESHOLD))
        ** 2
    )
    odds = _odds(expected) ** (1 - weight) * _odds(observed) ** weight
    return np.clip(odds / (1 + odds), 1e-4, 1 - 1e-4)


def _odds(share: np.ndarray | float) -> np.ndarray | float:
    return share / (1 - share)


def _split_counts_by_class(counts: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
    return np.stack([counts * (1 - toxic_shares), counts * toxic_shares], axis=1)


def _to_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities).astype(np.float32)


class LikelihoodScorer:
    """Scores texts under the ordinary and toxic models."""

    def __init__(self, tables: LogProbTables):
        self._tables = tables
        self._tokens = pd.Index(tables.tokens)
        self._bigrams = pd.Index(tables.bigrams)

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        tables = self._tables
        log_probs = tables.backoff.take(self._tokens.get_indexer(contexts), axis=0)
        log_probs += tables.unigram.take(self._tokens.get_indexer(tokens), axis=0)
        bigram_indices = self._bigrams.get_indexer(contexts << TOKEN_BITS | tokens)
        seen = np.flatnonzero(bigram_indices >= 0)
        log_probs[seen] = tables.bigram.take(bigram_indices[seen], axis=0)
        return log_probs

    def likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's `tokens` count and its per-token log-likelihood under the `ordinary` and `toxic` models."""
        rows, contexts, tokens = tokenize(texts)
        token_counts = np.bincount(rows, minlength=len(texts))
        sums = (
            np.bincount(rows, log_probs, len(texts))
            for log_probs in self.log_probabilities(contexts, tokens).T
        )
        ordinary, toxic = (total / np.maximum(token_counts, 1) for total in sums)
        return arrays.struct_array(tokens=token_counts, ordinary=ordinary, toxic=toxic)
