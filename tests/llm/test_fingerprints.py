from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict

import regex
import xxhash
from pyspark.sql import functions as F

from arrival_stability.llm import fingerprints
from arrival_stability.session import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words,
)

CORPUS = [(n, make_text(300, n)) for n in range(200)]


def _hash_longs(values, seed=42):
    for value in values:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", value), seed)
    return seed


def brute_force_fingerprints(rows):
    def hash_terms(text):
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return {
            int.from_bytes(xxhash.xxh64_digest(token.encode(), 42), signed=True)
            for token in tokens
        }

    doc_freqs = Counter(term for _, text in rows for term in hash_terms(text))
    lexicon = {
        term
        for term, doc_freq in doc_freqs.items()
        if 0.2 <= math.log(len(rows) / doc_freq, len(rows)) <= 0.8
    }
    results = set()
    for doc_id, text in rows:
        subsets = defaultdict(list)
        for term in sorted(hash_terms(text) & lexicon):
            uniform = (
                (_hash_longs([term], xxhash.xxh64_intdigest(bytes(4), 42)) >> 11) + 1
            ) / 2**53
            subsets[
                min(
                    int(math.log(uniform, fingerprints.SUBSET_DECAY)),
                    fingerprints.NUM_SUBSETS - 1,
                )
            ].append(term)
        hashes = [_hash_longs(subset) for subset in subsets.values()] or [
            xxhash.xxh64_intdigest((text or "").encode(), 42)
        ]
        results.add(
            (doc_id, "-".join(sorted(f"{value:016x}"[:12] for value in hashes)))
        )
    return results


def test_fingerprints_match_brute_force(spark):
    rows = CORPUS + make_edge_case_documents()
    docs = make_documents_df(spark, rows)
    result_df = fingerprints.compute_fingerprints(
        docs, fingerprints.build_lexicon(docs)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_fingerprints(rows)
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_large_corpus_lexicon_keeps_rare_terms_within_idf_range(spark):
    # With 300,000 documents, the IDF range covers document frequencies from 13 to 24,082.
    rare_term_rows = [
        (n, " ".join(f"in{doc_freq}" for doc_freq in range(11, 17) if n < doc_freq))
        for n in range(16)
    ]
    docs = make_documents_df(spark, rare_term_rows).union(
        spark.range(16, 300_000).withColumn("text", F.lit("common"))
    )
    lexicon = fingerprints.build_lexicon(docs)
    assert lexicon.count() == 4
    near_duplicates_df = make_documents_df(
        spark, [(1, "in13 in14 one"), (2, "in13 in14 other")]
    )
    assert (
        len(
            {
                row.fingerprint
                for row in fingerprints.compute_fingerprints(
                    near_duplicates_df, lexicon
                ).collect()
            }
        )
        == 1
    )


def test_similarity_decreases_with_edit_size(spark):
    original = words(300, 0)
    versions = [
        original,
        ["unheard,", *(word.upper() for word in reversed(original))],
        original[:290] + words(10, "little"),
        original[:200] + words(100, "much"),
        words(300, "other"),
    ]
    docs = make_documents_df(spark, list(enumerate(map(" ".join, versions))))
    fingerprint_by_id = dict(
        fingerprints.compute_fingerprints(
            docs, fingerprints.build_lexicon(make_documents_df(spark, CORPUS))
        ).collect()
    )
    pairs_df = create_small_df(
        spark,
        [(fingerprint_by_id[0], fingerprint_by_id[n]) for n in range(1, 5)],
        "a string, b string",
    )
    similarities = pairs_df.select(
        fingerprints.fingerprint_similarity(F.col("a"), F.col("b"))
    ).collect()
    reordered, small_edit, large_edit, unrelated = (row[0] for row in similarities)
    assert 1 == reordered > small_edit > 0.6 > large_edit > 0.1 > unrelated >= 0
