"""Toxicity scoring with class-conditional Kneser-Ney language models.

Spark counts the n-grams of the labelled examples and aggregates the model statistics. The pruned models are
broadcast, and each text is scored by its per-token log-likelihood ratio between the toxic and non-toxic models.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm import arrays, kneser_ney
from arrival_stability.llm.corpus import identity, stored, unnest_rows, sanitize_text
from arrival_stability.llm.kneser_ney import NO_CONTEXT, START, TOKEN_BITS, NgramCounts
from arrival_stability.llm.words import WordSequence
from arrival_stability.operators.joins import broadcast_if_small

MAX_EXAMPLES = 200_000
MAX_ENTRIES = 300_000
MIN_COUNT = 3
# Examples that share any MinHash value are compared, and are near-duplicates at or above this Jaccard similarity.
MIN_HASHES, COPY_SIMILARITY = 4, 0.8
# Cap the contexts counted per token and example, so that no single example can make a token look toxic.
MAX_CONTEXTS_PER_EXAMPLE = 6
# Bin width and symmetric clipping limit, in nats per token, of the histogram used to calibrate the threshold.
RATIO_STEP, RATIO_LIMIT = 0.0005, 20.0
MAX_BUFFERED_NGRAMS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast `LogProbTables`, the log-likelihood ratio that scores 0.5, and the steepness of the sigmoid."""

    tables: Broadcast
    threshold: float
    steepness: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a label (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are sampled by hash. Null ids and labels are ignored, and an id is toxic if
    any of its labels is. Exact and near-duplicates count as one example. Of the unigrams and bigrams counted at
    least `MIN_COUNT` times, the models keep all that differ significantly between the classes. The rest back off
    unless they are among the `max_entries` most frequent. Without toxic examples, no text is classified as toxic.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    counts = (
        examples.mapInArrow(_count_ngrams, "key long, counts long")
        .groupBy("key")
        .sum("counts")
    )
    toxic = F.shiftright("sum(counts)", 32)
    total = F.col("sum(counts)") % (1 << 32)
    counts = stored(
        counts.select("key", toxic.alias("toxic"), total.alias("total")), "expressions"
    )
    tables = docs.sparkSession.sparkContext.broadcast(
        tuple(_estimate_tables(counts, max_entries))
    )

    likelihoods = examples.select(
        "toxic", _per_token_log_likelihoods(tables, F.col("text")).alias("per_token")
    )
    ratio_bin = F.floor(
        F.greatest(
            F.least(_log_likelihood_ratio(), F.lit(RATIO_LIMIT)), F.lit(-RATIO_LIMIT)
        )
        / RATIO_STEP
    )
    histogram = (
        likelihoods.groupBy(ratio_bin).agg(F.sum("toxic"), F.count("*")).collect()
    )
    return ToxicityModel(
        tables, *_calibrate(np.array(sorted(histogram), float).reshape(-1, 3))
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the per-token `log_ratio` of each row's full text, and a `score` from 0 to 1 where 0.5 or more is toxic.

    The score depends only on the text. Null texts and texts without words score 0. Existing `log_ratio` and `score`
    columns are replaced.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        _per_token_log_likelihoods(model.tables, sanitize_text()).alias("per_token"),
    )
    score = (
        1 + F.tanh(model.steepness * (_log_likelihood_ratio() - model.threshold) / 2)
    ) / 2
    return unnest_rows(
        rows,
        log_ratio=_log_likelihood_ratio(),
        score=F.when(F.col("per_token.tokens") > 0, score).otherwise(0.0),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Return the rows that score below `max_score`, unchanged."""
    scored = with_toxicity(docs.select("text", F.struct("*").alias("original")), model)
    return scored.where(F.col("score") < max_score).select("original.*")


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).cast("long").alias("toxic")
    )
    # Pre-filter to about twice the limit, so that the exact top-k does not have to sort all labels.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sample = broadcast_if_small(
        doc_labels.where(hash_bucket < 2 * max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(
        "doc_id", identity().alias("identity"), sanitize_text().alias("text")
    )
    lsh_keys = F.arrow_udf(_compute_lsh_keys, "array<long>")("text").alias("families")
    labelled = stored(
        texts.join(sample, "doc_id").select("identity", "toxic", lsh_keys).distinct(),
        "labelled",
    )
    deduplicated = labelled.join(
        _find_near_duplicates(texts.drop("doc_id"), labelled), "identity", "left_anti"
    ).drop("families")
    return texts.join(broadcast_if_small(deduplicated), "identity").select(
        "text", "toxic"
    )


def _find_near_duplicates(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the `identity` of each near-duplicate example.

    In each of its LSH buckets (`families`), an example is compared to the same-label member with the lowest `identity`.
    """
    members = labelled.select(
        "identity", "toxic", F.explode("families").alias("family")
    )
    buckets = members.groupBy("family", "toxic").agg(
        F.min("identity").alias("first"), F.count("*").alias("size")
    )
    candidates = members.join(
        broadcast_if_small(buckets.where("size > 1")), ["family", "toxic"]
    ).where("identity <> first")
    pairs = broadcast_if_small(candidates.select("identity", "first").distinct())
    paired_ids = broadcast_if_small(
        pairs.select(
            F.explode(F.array("identity", "first")).alias("identity")
        ).distinct()
    )
    paired_texts = stored(texts.join(paired_ids, "identity").distinct(), "compared")
    originals = paired_texts.select(
        F.col("identity").alias("first"), F.col("text").alias("original")
    )
    is_near_duplicate = (
        F.arrow_udf(_jaccard_similarities, "double")("text", "original")
        >= COPY_SIMILARITY
    )
    return (
        paired_texts.join(pairs, "identity")
        .join(originals, "first")
        .where(is_near_duplicate)
        .select("identity")
    )


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, or the sum of its word hashes if it is too short to shingle."""
    for row_slice in arrays.iter_row_slices(texts):
        words = WordSequence(texts[row_slice])
        hashes = words.hashes()
        shingles = words.shingles(5)
        for start, end in zip(words.bounds, words.bounds[1:]):
            yield (
                pd.unique(shingles[start : end - 4])
                if end - start > 4
                else hashes[start:end].sum(keepdims=True)
            )


def _compute_lsh_keys(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash values, one of which near-duplicates likely share, and a hash of all its shingles."""
    salts = arrays.generate_salts(MIN_HASHES, 0)[:, None]
    salted_hashes = (
        arrays.mix64(shingles + salts).view(np.int64)
        for shingles in _shingle_sets(texts)
    )
    return pa.array(
        [np.append(hashes.min(axis=1), hashes.sum()) for hashes in salted_hashes],
        pa.list_(pa.int64()),
    )


def _jaccard_similarities(texts: pa.Array, originals: pa.Array) -> pa.Array:
    """Compute the Jaccard similarity between the shingle sets of each pair of texts."""
    similarities = []
    for left, right in zip(_shingle_sets(texts), _shingle_sets(originals)):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        similarities.append(
            intersection_size / (len(left) + len(right) - intersection_size)
        )
    return pa.array(similarities, pa.float64())


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts, with the toxic count in the upper 32 bits and the total in the lower 32.

    Each example counts a bigram once, and a token once per distinct context up to `MAX_CONTEXTS_PER_EXAMPLE`.
    """
    partial_counts = []
    for batch in arrays.chunks(batches):
        rows, contexts, tokens = kneser_ney.tokenize(batch["text"])
        increments = batch["toxic"].to_numpy() << 32 | 1
        bigrams, rows, _ = _count_per_example(contexts << TOKEN_BITS | tokens, rows)
        partial_counts.append(_sum_by_sorted_key(bigrams, increments[rows]))
        tokens, rows, context_counts = _count_per_example(
            NO_CONTEXT << TOKEN_BITS | bigrams % (1 << TOKEN_BITS), rows
        )
        partial_counts.append(
            _sum_by_sorted_key(
                tokens,
                increments[rows] * np.minimum(context_counts, MAX_CONTEXTS_PER_EXAMPLE),
            )
        )
        if sum(part.shape[1] for part in partial_counts) >= MAX_BUFFERED_NGRAMS:
            yield from _merge_partial_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_partial_counts(partial_counts)


def _count_per_example(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (key, row) pairs, grouped by key, and the number of occurrences of each."""
    codes, unique_keys = pd.factorize(keys)
    pairs, counts = np.unique(codes << 32 | rows, return_counts=True)
    return unique_keys[pairs >> 32], pairs & 0xFFFFFFFF, counts


def _sum_by_sorted_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    group_starts = np.flatnonzero(arrays.changes(keys))
    return np.stack([keys[group_starts], np.add.reduceat(counts, group_starts)])


def _merge_partial_counts(partial_counts: list[np.ndarray]) -> list[pa.RecordBatch]:
    keys, counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys)
    return pa.table(
        list(_sum_by_sorted_key(keys[order], counts[order])), names=["key", "counts"]
    ).to_batches(100_000)


def _estimate_tables(counts: DataFrame, max_entries: int) -> kneser_ney.LogProbTables:
    """Estimate the log-probability tables, aggregating all n-grams in Spark and collecting only the retained ones."""
    is_bigram = F.col("key") >= 1 << TOKEN_BITS
    bigram_types, singletons, doubletons, toxic, total = counts.agg(
        F.count_if(is_bigram),
        F.count_if(is_bigram & (F.col("total") == 1)),
        F.count_if(is_bigram & (F.col("total") == 2)),
        F.sum(F.when(~is_bigram, F.col("toxic"))),
        F.sum(F.when(~is_bigram, F.col("total"))),
    ).first()

    bigrams = counts.where(is_bigram)
    start_bigrams = counts.where(F.shiftright("key", TOKEN_BITS) == START).groupBy(
        F.lit(START).cast("long").alias("key")
    )
    tokens = counts.where(~is_bigram).union(
        start_bigrams.agg(F.sum("toxic"), F.sum("total"))
    )
    toxic_share = ((toxic or 0) + 1) / ((total or 0) + 2)
    significant_tokens = _filter_significant_ngrams(
        tokens, tokens.limit(0), toxic_share
    )
    significant_bigrams = _filter_significant_ngrams(
        bigrams, significant_tokens, toxic_share
    )

    # A bigram is only used if both of its tokens are in the vocabulary.
    bigram_tokens = F.explode(
        F.array(F.shiftright("key", TOKEN_BITS), F.col("key") % (1 << TOKEN_BITS))
    )
    required_keys = broadcast_if_small(
        significant_tokens.select("key")
        .union(significant_bigrams.select(bigram_tokens))
        .distinct()
    )
    vocabulary = broadcast_if_small(
        _keep_most_frequent(tokens, max_entries)
        .union(tokens.join(required_keys, "key"))
        .distinct()
    )
    token_contributions = F.array(
        F.struct(
            F.shiftright("key", TOKEN_BITS).alias("key"),
            F.lit(0).alias("ends"),
            F.col("total").alias("begins"),
        ),
        F.struct(
            (F.col("key") % (1 << TOKEN_BITS)).alias("key"),
            F.lit(1).alias("ends"),
            F.lit(0).alias("begins"),
        ),
    )
    token_stats = (
        bigrams.select(F.inline(token_contributions))
        .join(vocabulary, "key")
        .groupBy(*vocabulary.columns)
        .sum("ends", "begins")
    )
    *token_counts, continuations, context_totals = _collect_as_numpy(token_stats)
    return kneser_ney.estimate_log_probs(
        NgramCounts(*token_counts),
        continuations,
        context_totals,
        NgramCounts(
            *_collect_as_numpy(
                _keep_most_frequent(bigrams, max_entries)
                .union(significant_bigrams)
                .distinct()
            )
        ),
        bigram_types=bigram_types,
        toxic_share=toxic_share,
        discount=(singletons + 1) / (singletons + 2 * doubletons + 2),
    )


def _filter_significant_ngrams(
    counts: DataFrame, significant_tokens: DataFrame, toxic_share: float
) -> DataFrame:
    """Return the n-grams whose class counts differ significantly from what their constituent tokens predict."""
    broadcast_tokens = counts.sparkSession.sparkContext.broadcast(
        _collect_as_numpy(significant_tokens)
    )

    @F.arrow_udf("boolean")
    def is_significant(keys: pa.Array, toxic: pa.Array, total: pa.Array) -> pa.Array:
        ngrams = NgramCounts(keys.to_numpy(), toxic.to_numpy(), total.to_numpy())
        return pa.array(
            kneser_ney.is_significant(
                ngrams, NgramCounts(*broadcast_tokens.value), toxic_share
            )
        )

    return stored(
        counts.where(F.col("total") >= MIN_COUNT).where(
            is_significant("key", "toxic", "total")
        ),
        "significant",
    )


def _keep_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent n-grams, keeping or dropping ties together.

    The count histogram is safe to collect, as the number of examples bounds the number of distinct counts.
    """
    frequent = counts.where(F.col("total") >= MIN_COUNT)
    for total, num_ngrams in sorted(
        frequent.groupBy("total").count().collect(), reverse=True
    ):
        limit -= num_ngrams
        if limit < 0:
            return frequent.where(F.col("total") > total)
    return frequent


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by("key").columns]


def _per_token_log_likelihoods(tables: Broadcast, text: Column) -> Column:
    @F.arrow_udf("tokens long, ordinary double, toxic double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = kneser_ney.LikelihoodScorer(kneser_ney.LogProbTables(*tables.value))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    scorer.likelihoods(texts[row_slice])
                    for row_slice in arrays.iter_row_slices(texts)
                ]
            )

    return score_batches(text)


def _log_likelihood_ratio() -> Column:
    return F.col("per_token.toxic") - F.col("per_token.ordinary")


def _calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Return the threshold that minimizes training errors, and the sigmoid steepness that minimizes log loss for it."""
    bins, toxic, total = histogram.T
    non_toxic = total - toxic
    ratios = (bins + 0.5) * RATIO_STEP
    if not toxic.any() or not non_toxic.any():
        return RATIO_LIMIT, 1.0
    errors = np.cumsum(toxic) + non_toxic.sum() - np.cumsum(non_toxic)
    best_index = errors.argmin()
    threshold = (
        ratios[best_index] + np.append(ratios, RATIO_LIMIT)[best_index + 1]
    ) / 2
    slopes = np.geomspace(1, 200, 40)
    margins = np.outer(slopes, ratios - threshold)
    losses = np.logaddexp(0, -margins) @ toxic + np.logaddexp(0, margins) @ non_toxic
    return float(threshold), float(slopes[losses.argmin()])
