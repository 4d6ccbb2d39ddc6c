"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004), in built-in functions.

The lexicon holds the terms that are neither common nor rare. A signature is the hash of a document's sorted,
distinct terms within one random subset of the lexicon, so an edit changes only the signatures of the subsets that it
touches. The subsets shrink geometrically: whatever a document's length, some of them hold just a few of its terms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm.corpus import sanitize_text
from arrival_stability.operators.joins import broadcast_if_small

IDF_BAND = (0.2, 0.8)
NUM_SUBSETS = 128
SUBSET_DECAY = 0.93
SIGNATURE_DIGITS = 12


def extract_term_hashes(text: Column) -> Column:
    """Hashes of the distinct runs of letters and digits, in lower case."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"))
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Every `term` whose inverse document frequency, `ln(N / df)` over all N rows, lies within a band.

    The band is given in shares of `ln(N)`, at every size. So the lexicon grows with the corpus, and `fingerprints`
    shuffles one that is too large to be broadcast.
    """
    rows = max(docs.count(), 2)
    frequencies = (
        docs.select(F.explode(extract_term_hashes(sanitize_text())).alias("term"))
        .groupBy("term")
        .count()
    )
    low, high = (share * math.log(rows) for share in idf_band)
    return frequencies.filter(
        F.log(F.lit(rows) / F.col("count")).between(low, high)
    ).select("term")


def compute_fingerprints(
    docs: DataFrame,
    lexicon_terms: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: int = NUM_SUBSETS,
    seed: int = 0,
) -> DataFrame:
    """The documents with a `fingerprint` in place of their `text`: their signatures in hex, joined by dashes.

    Equal texts have equal fingerprints, and null counts as empty. A text without lexicon terms has one signature,
    of the whole text, so that it matches only its copies. Rows equal in `keys` and text give one row; keys may be
    null. Other columns are passed on. Input that is partitioned by some of the keys is not shuffled again,
    as long as the lexicon is small enough to be broadcast.
    """
    others = [
        name
        for name in docs.columns
        if name not in keys and name.lower() not in ("text", "fingerprint")
    ]
    key_names = [f"key_{number}" for number in range(len(keys))]
    texts = docs.select(
        *(F.col(key).alias(name) for key, name in zip(keys, key_names)),
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.struct(
            F.lit(0).alias("text"), *(F.col(f"`{name}`") for name in others)
        ).alias("others"),
        extract_term_hashes(sanitize_text()).alias("terms"),
    )
    document = [*key_names, "text_hash"]

    # A null term stands for the document itself. It carries the other columns, and keeps texts without terms.
    occurrences = texts.select(
        "*", F.explode(F.array_append("terms", F.lit(None).cast("long"))).alias("term")
    )
    dealt = broadcast_if_small(
        lexicon_terms.select("term", _assign_subset(subsets, seed).alias("subset"))
    )
    kept = occurrences.join(dealt, "term", "left").filter(
        "term IS NULL OR subset IS NOT NULL"
    )
    kept = kept.select(
        *document,
        "subset",
        "term",
        F.when(F.isnull("term"), F.col("others")).alias("others"),
    )

    carried = F.first("others", ignorenulls=True).alias("others")
    signature = F.when(
        F.isnotnull("subset"),
        _to_hex_signature(F.xxhash64(F.sort_array(F.collect_set("term")))),
    )
    signatures = kept.groupBy(*document, "subset").agg(
        signature.alias("signature"), carried
    )
    joined = F.array_join(F.sort_array(F.collect_list("signature")), "-").alias(
        "signatures"
    )
    return (
        signatures.groupBy(*document)
        .agg(joined, carried)
        .select(
            *(F.col(name).alias(key) for key, name in zip(keys, key_names)),
            *(F.col("others")[name].alias(name) for name in others),
            F.coalesce(
                F.nullif("signatures", F.lit("")), _to_hex_signature(F.col("text_hash"))
            ).alias("fingerprint"),
        )
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of their signatures that two fingerprints have in common, from 0 to 1."""
    ones = F.split(one, "-")
    others = F.split(other, "-")
    return 2 * F.size(F.array_intersect(ones, others)) / (F.size(ones) + F.size(others))


def _assign_subset(subsets: int, seed: int) -> Column:
    """The subset to which a term is dealt at random. Each is smaller than the one before; the last takes the rest."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "term"), 11) + 1) / 2.0**53
    return F.least(
        F.floor(F.log(uniform) / math.log(SUBSET_DECAY)), F.lit(subsets - 1)
    ).cast("int")


def _to_hex_signature(value: Column) -> Column:
    return F.lower(
        F.lpad(
            F.hex(F.shiftrightunsigned(value, 64 - 4 * SIGNATURE_DIGITS)),
            SIGNATURE_DIGITS,
            "0",
        )
    )
