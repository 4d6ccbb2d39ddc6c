"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arrival_stability.session import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé xi yo zu".split()

Document = tuple[int | None, str | None]


def words(count: int, seed: object) -> list[str]:
    """Generate random words of one to three syllables, so that some are common and most are rare."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def make_edge_case_documents(long_words: int = 30_000) -> list[Document]:
    """Return documents covering null and blank texts, null and duplicate IDs, duplicate rows, and long or repetitive texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "ÀB  CD ef 😀\x00"),
        (None, make_text(80, "no id")),
        (None, None),
        (905, make_text(80, "no id")),
        (906, make_text(90, "twice")),
        (-7, make_text(70, "negative")),
        (2**62, make_text(70, "negative")),
        (907, make_text(60, "first under one id")),
        (907, make_text(60, "second under one id")),
        (908, make_text(long_words, "long")),
        (909, "ha " * 3000),
        (910, "x" * 5000),
        (906, make_text(90, "twice")),
    ]
