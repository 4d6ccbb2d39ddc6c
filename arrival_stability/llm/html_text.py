"""Main-content extraction from web pages, using consensus among pages from the same host.

Each page scores its containers and votes for the normalized tag-and-class path of the best one. Votes are aggregated
by host. Pages are then parsed again using their host's consensus paths, which corrects cases where per-page scoring
picks the wrong container, such as a short article next to a long, unlabelled teaser.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm.corpus import stored, unnest_rows, sanitize_text
from arrival_stability.llm.html_outline import PageOutline
from arrival_stability.operators.joins import broadcast_if_small

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.25


def extract_host(url: Column) -> Column:
    """Return the lowercased host without port or user info, or null if the URL has no host."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1)
        ),
        F.lit(""),
    )


def find_best_content_path(page: str) -> str | None:
    """Return the path of the highest-scoring container, or None if no container has a positive score."""
    outline = PageOutline(page)
    best = max(outline.containers, key=outline.score)
    return best.path if outline.score(best) > 0 else None


def main_text(page: str, paths: Sequence[str] = ()) -> dict[str, str | bool]:
    """Extract the text of the highest-scoring container at one of `paths`, falling back to the best one overall."""
    outline = PageOutline(page)
    consensus_containers = [
        container for container in outline.containers[1:] if container.path in paths
    ]
    best = max(consensus_containers or outline.containers, key=outline.score)
    text = outline.text(best) if consensus_containers or outline.score(best) > 0 else ""
    return {
        "text": text,
        "content_path": best.path,
        "by_consensus": bool(consensus_containers),
    }


def compute_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return the `paths` that meet the vote thresholds for each `host`: one per layout, at most `1 / min_share`."""

    @F.arrow_udf("string")
    def best_path_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            [find_best_content_path(page.as_py()) for page in markup], pa.string()
        )

    page_paths = pages.select(
        extract_host(F.col("url")).alias("host"),
        best_path_udf(sanitize_text("html")).alias("path"),
    )
    vote_counts = stored(
        page_paths.groupBy("host", "path").agg(F.count("*").alias("votes")), "votes"
    ).dropna()
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    consensus_paths = vote_counts.filter(F.col("votes") >= min_votes).join(
        host_totals, "host"
    )
    consensus_paths = consensus_paths.filter(
        F.col("votes") >= min_share * F.col("turnout")
    )
    return consensus_paths.groupBy("host").agg(
        F.sort_array(F.collect_list("path")).alias("paths")
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add `text`, `content_path` and `by_consensus` columns to each row of `pages` (`url`, `html`).

    `paths` is precomputed output of `compute_consensus_paths`; by default it is computed from `pages`. The text is
    the main content without boilerplate, one line per block, with character references decoded and whitespace
    collapsed. Null or empty HTML yields empty text. A page with no host or no matching consensus path falls back to
    per-page scoring. Duplicate rows are kept, and each counts as a vote. Existing output columns are overwritten.
    """

    @F.arrow_udf("text string, content_path string, by_consensus boolean")
    def main_text_udf(markup: pa.Array, path_lists: pa.Array) -> pa.Array:
        results = [
            main_text(page.as_py(), host_paths.as_py() or ())
            for page, host_paths in zip(markup, path_lists)
        ]
        fields = {
            "text": pa.string(),
            "content_path": pa.string(),
            "by_consensus": pa.bool_(),
        }
        return pa.array(results, pa.struct(fields))

    consensus_paths = broadcast_if_small(
        compute_consensus_paths(pages) if paths is None else paths
    )
    joined = pages.select(
        extract_host(F.col("url")).alias("host"), F.struct("*").alias("row")
    ).join(consensus_paths, "host", "left")
    extracted = joined.select(
        "row", main_text_udf(sanitize_text("row.html"), "paths").alias("found")
    )
    return unnest_rows(
        extracted,
        **{
            name: F.col("found")[name]
            for name in ("text", "content_path", "by_consensus")
        },
    )
