"""Contract tests for all operators: empty input, and extra columns whose names collide with internal columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrival_stability.llm import (
    decontamination,
    fingerprints,
    html_text,
    packing,
    passages,
    queries,
    sharding,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
)
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import read_table, table_path
from tests.llm.corpora import make_documents_df, make_text

CONFLICTING_COLUMNS = (
    "row identity seniority key count place source first offers cut ranges term terms subset others original "
    "per_token family host paths found rank piece group node root repeat_no text_hash signature col1 dotted.name"
).split()
OUTPUT_COLUMNS = "fingerprint spans kept source_doc_ids score log_ratio matches shard virtual_slot content_path offset".split()


def _make_benchmark_df(docs):
    return create_small_df(
        docs.sparkSession, [(1, make_text(20, "item"))], "item_id long, text string"
    )


def _make_labels_df(docs):
    return create_small_df(
        docs.sparkSession,
        [(1, 1), (2, 0), (3, None), (None, 1)],
        "doc_id long, toxic int",
    )


def _shard_documents(docs):
    return sharding.with_shard_position(
        sharding.assign_shards(
            docs, sharding.balance_slots(sharding.collect_slot_sizes(docs), 4)
        )
    )


def _pack_documents(docs):
    extra_columns = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS
    }
    return packing.pack_sequences(
        tokens.tokenize_into_pieces(docs, 2048).withColumns(extra_columns)
    )


OPERATORS = {
    "fingerprints": lambda docs: fingerprints.compute_fingerprints(
        docs, fingerprints.build_lexicon(docs)
    ),
    "main_text": lambda docs: html_text.extract_main_text(
        docs.withColumns({"url": F.lit("//a"), "html": docs.text})
    ),
    "passages": passages.remove_repeated_passages,
    "packing": _pack_documents,
    "sharding": _shard_documents,
    "substrings": suffix_dedup.remove_repeats,
    "toxicity": lambda docs: toxicity.with_toxicity(
        docs, toxicity.fit(docs, _make_labels_df(docs))
    ),
    "simhash": simhash.drop_near_duplicates,
    "decontamination": lambda docs: decontamination.with_benchmark_matches(
        docs, _make_benchmark_df(docs)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark, name):
    docs = make_documents_df(
        spark,
        [
            (1, make_text(70, 1)),
            (2, make_text(70, 1) + " " + make_text(200, 2)),
            (3, None),
        ],
    )
    result_df = OPERATORS[name](
        docs.withColumns(
            {column: F.lit("mine") for column in CONFLICTING_COLUMNS + OUTPUT_COLUMNS}
        )
    )

    rows = result_df.collect()
    assert len(result_df.columns) == len(set(result_df.columns))
    assert sorted(row.doc_id for row in rows) == [1, 2, 3]
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


def test_all_queries_return_no_rows_for_empty_tables(spark, small_folder, tmp_path):
    for table in ("documents", "pages", "labels", "benchmark"):
        read_table(spark, small_folder, table).limit(0).write.parquet(
            table_path(str(tmp_path), table)
        )
    for query in (
        queries.page_main_text,
        queries.repeated_passages,
        queries.packed_pieces,
        queries.archived_pages,
        queries.balanced_shards,
        queries.repeated_substrings,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.benchmark_contamination,
    ):
        assert query(spark, str(tmp_path)).collect() == []
