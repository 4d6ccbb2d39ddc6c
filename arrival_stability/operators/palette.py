"""Route group and colour lookups by route name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrival_stability.operators.ranking import first_per_group

# Routes with no assigned colours default to grey with white text.
DEFAULT_COLOR = "808285"
DEFAULT_TEXT_COLOR = "ffffff"
COLOR_COLUMNS = ("route_group_name", "hex_color", "text_hex_color")

_NGRAM_LENGTH = 3


def build_route_palette(colors: DataFrame) -> DataFrame:
    """Return the distinct combinations of group name, colour and text colour."""
    return colors.select(*COLOR_COLUMNS).distinct()


def with_exact_colors(routes: DataFrame, colors: DataFrame) -> DataFrame:
    """Left join colours on the exact route name, producing one row per distinct match."""
    color_lookup = _with_default_colors(
        colors.select("route_short_name", *COLOR_COLUMNS)
    ).distinct()
    return _with_default_colors(routes.join(color_lookup, "route_short_name", "left"))


def with_longest_match_colors(
    routes: DataFrame, colors: DataFrame, key: Sequence[str]
) -> DataFrame:
    """For each `key`, keep the row whose route name contains the longest group name and add that group's colours."""
    order_by = [
        -F.coalesce(F.length("route_group_name"), F.lit(0)),
        "route_short_name",
        *COLOR_COLUMNS,
    ]
    return _with_default_colors(
        first_per_group(_join_palette_by_substring(routes, colors), key, order_by)
    )


def compute_color_coverage(raw: DataFrame, colors: DataFrame) -> DataFrame:
    """Report the exact and longest-match lookup results for each route name in the raw data."""
    name_col = "route_short_name"
    route_counts = (
        raw.filter(F.isnotnull(name_col))
        .groupBy(name_col)
        .agg(F.count("*").alias("snapshot_rows"))
    )
    exact_matches = (
        colors.select(name_col, *COLOR_COLUMNS)
        .distinct()
        .groupBy(name_col)
        .agg(F.count("*").alias("exact_matches"))
    )
    palette_matches = (
        _join_palette_by_substring(route_counts, colors)
        .groupBy(name_col, "snapshot_rows")
        .agg(F.count("route_group_name").alias("palette_matches"))
    )
    return (
        with_longest_match_colors(palette_matches, colors, [name_col])
        .join(exact_matches, name_col, "left")
        .fillna({"exact_matches": 0})
        .select(
            name_col,
            "snapshot_rows",
            "exact_matches",
            "palette_matches",
            *COLOR_COLUMNS,
        )
    )


def _join_palette_by_substring(routes: DataFrame, colors: DataFrame) -> DataFrame:
    """Left join each route to every palette entry whose group name it contains, compared in upper case.

    A route name can only contain a group name if it contains its prefix, so joining route n-grams to group
    prefixes finds every match without a cross join. Unmatched n-grams produce rows with null palette columns.
    """
    route_name = F.upper("route_short_name")
    group_name = F.upper("route_group_name")
    palette = build_route_palette(colors).withColumn(
        "_opening", F.left(group_name, F.lit(_NGRAM_LENGTH))
    )
    route_ngrams = routes.withColumn("_fragment", F.explode_outer(_ngrams(route_name)))
    join_condition = (F.col("_fragment") == F.col("_opening")) & F.contains(
        route_name, group_name
    )
    return route_ngrams.join(palette, join_condition, "left").drop(
        "_fragment", "_opening"
    )


def _ngrams(text: Column) -> Column:
    """Return the distinct substrings of up to `_NGRAM_LENGTH` characters, including the empty string."""
    ngrams_by_length = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"))
        for n in range(_NGRAM_LENGTH + 1)
    ]
    return F.array_distinct(F.concat(*ngrams_by_length))


def _with_default_colors(routes: DataFrame) -> DataFrame:
    return routes.withColumns(
        {
            "route_group_name": F.coalesce("route_group_name", "route_short_name"),
            "hex_color": F.coalesce("hex_color", F.lit(DEFAULT_COLOR)),
            "text_hex_color": F.coalesce("text_hex_color", F.lit(DEFAULT_TEXT_COLOR)),
        }
    )
